"""Text templates for license detection: license names, grant statements, and standard notices."""

from __future__ import annotations

from typing import NamedTuple

PROPRIETARY = "proprietary"


class License(NamedTuple):
    """A license's SPDX identifier, family, common names, and excerpts from its text or standard notice."""

    spdx_id: str
    family: str
    names: tuple[str, ...]
    paragraphs: tuple[str, ...] = ()


def _gnu_license(family: str, title: str, version: str) -> License:
    acronym = family.upper()
    short_version = version.removesuffix(".0")
    notice = (
        f"is free software: you can redistribute it and/or modify it under the terms of the {title} as published by "
        f"the Free Software Foundation, either version {short_version} of the License, or (at your option) any later version."
    )
    names = (
        f"{title}, version {short_version}",
        f"{title} v{version}",
        f"GNU {acronym} v{short_version}",
        f"{acronym}v{short_version}",
    )
    return License(
        f"{acronym}-{version}",
        family,
        (*names, f"{acronym}-{short_version}"),
        (notice,),
    )


def _creative_commons_license(terms: str, title: str, version: str) -> License:
    names = (f"CC {terms} {version}", f"Creative Commons {title} {version} License")
    return License(f"CC-{terms}-{version}", f"cc-{terms.lower()}", names)


_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

LICENSES = (
    License(
        "MIT",
        "mit",
        ("MIT License", "Expat License", "MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    License(
        "Apache-2.0",
        "apache",
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 License",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ),
    ),
    License(
        "BSD-2-Clause",
        "bsd",
        (
            "BSD 2-Clause License",
            "2-clause BSD License",
            "Simplified BSD License",
            "BSD-2-Clause",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
        ),
    ),
    License(
        "BSD-3-Clause",
        "bsd",
        (
            "BSD 3-Clause License",
            "3-clause BSD License",
            "New BSD License",
            "BSD-3-Clause",
        ),
        (
            "nor the names of its contributors may be used to endorse or promote products derived from this software "
            "without specific prior written permission.",
        ),
    ),
    License(
        "ISC",
        "isc",
        ("ISC License", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted",
        ),
    ),
    _gnu_license("gpl", "GNU General Public License", "2.0"),
    _gnu_license("gpl", "GNU General Public License", "3.0"),
    _gnu_license("lgpl", "GNU Library General Public License", "2.0"),
    _gnu_license("lgpl", "GNU Lesser General Public License", "2.1"),
    _gnu_license("lgpl", "GNU Lesser General Public License", "3.0"),
    _gnu_license("agpl", "GNU Affero General Public License", "3.0"),
    License(
        "GFDL-1.3",
        "gfdl",
        ("GNU Free Documentation License, Version 1.3",),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            "Documentation License",
        ),
    ),
    License("MPL-1.1", "mpl", ("Mozilla Public License Version 1.1", "MPL 1.1")),
    License(
        "MPL-2.0",
        "mpl",
        ("Mozilla Public License, version 2.0", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    License(
        "EPL-2.0",
        "epl",
        ("Eclipse Public License 2.0", "EPL 2.0"),
        (
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0",
        ),
    ),
    *(
        _creative_commons_license(terms, title, version)
        for terms, title in _CREATIVE_COMMONS_TERMS.items()
        for version in ("3.0", "4.0")
    ),
    *(
        License(f"LicenseRef-CC-{terms}", f"cc-{terms.lower()}", (f"CC {terms}",))
        for terms in _CREATIVE_COMMONS_TERMS
    ),
    License(
        "CC0-1.0",
        "public-domain",
        ("CC0 1.0", "Creative Commons Zero Public Domain Dedication"),
        (
            "CC0 1.0 Universal",
            "has waived all copyright and related or neighboring rights to this work.",
        ),
    ),
    License(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License(
        "LicenseRef-Public-Domain",
        "public-domain",
        (),
        (
            "This work is in the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    License(
        "LicenseRef-Proprietary",
        PROPRIETARY,
        (),
        (
            "All rights reserved.",
            "Copyright (c) All rights reserved.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
            "No part of this publication may be reproduced, distributed or transmitted in any form or by any means "
            "without the prior written permission of the publisher.",
        ),
    ),
)

# Grant statement templates. The placeholder takes a license name.
GRANTS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "This work is licensed under the {}.",
    "This work is licensed under a {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}.",
    "Available under {}.",
    "This code is {}.",
    "License: {}",
)

# Templates for dual licensing and for negated grants.
DUAL_GRANT = "Dual licensed under {} or {}."
DENIALS = (
    "This work is not licensed under the {}.",
    "It is no longer available under {}.",
    "The files were never released under the {}.",
    "It may not be distributed under the terms of the {}.",
    "This code is not {}.",
)

# Licenses outside the listed families. Their grants are labeled unknown so grant phrasing alone doesn't imply a family.
OTHER_LICENSES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "zlib License",
    "Open Font License, Version 1.1",
    "European Union Public License 1.2",
    "Open Government Licence v3.0",
    "Business Source License 1.1",
    "Server Side Public License, version 1",
    "Python Software Foundation License Version 2",
    "Open Database License",
    "Academic Free License 3.0",
    "LaTeX Project Public License, version 1.3",
    "Common Public License 1.0",
    "Apple Public Source License, Version 2.0",
    "Eiffel Forum License, Version 2.0",
    "OpenLDAP 2.0 License",
    "Free Art License 1.3",
    "Zope Public License 2.1",
    "same license",
    "end user license agreement",
    "Gaming Act",
)

# Hard negatives: mentions of licenses, rights or related organizations that grant nothing, plus a clause shared by
# many licenses.
NON_LICENSE_MENTIONS = (
    "You need a driving license to rent a car.",
    "The restaurant is licensed to sell wine to the general public.",
    "The new version 3.0 was released last week.",
    "Version 2.0 of the software is free of charge.",
    "She studied computer science at MIT.",
    "The Apache helicopter landed at dawn.",
    "The site runs on an Apache server under BSD.",
    "Mozilla released a new browser.",
    "The eclipse was visible to the public.",
    "GNU is an operating system of the Free Software Foundation.",
    "Creative Commons is a nonprofit organization.",
    "The MIT License is shorter than most.",
    "Many people argue about the GNU General Public License.",
    "All seats are reserved.",
    "All citizens have equal rights.",
    "Please cc me on the reply by Monday.",
    "The domain name was sold at a public auction.",
    "The source code is available on request.",
    "This work is the first of its kind.",
    "The name of the Copyright Holder may not be used to endorse or promote products derived from this software "
    "without specific prior written permission.",
)
