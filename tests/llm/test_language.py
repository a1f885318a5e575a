"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strikeline.llm.arrays import flatten_bytes
from strikeline.llm.language import (
    LanguageModel,
    count_phrases,
    identify_languages,
    pack_transitions,
    build_suffix_automaton,
    train_languages,
)
from strikeline.llm.queries import predicted_languages, read_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_sentence,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": (*SYLLABLES[:7], "sch", "ung", "ei"),
    "cc": ("да", "не", "ко", "ст", "ов"),
}


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.text("abé", min_size=1, max_size=60),
    st.lists(st.text("abcé", min_size=1, max_size=40), min_size=1, max_size=4),
)
def test_phrase_counts_match_greedy_parse(reference, texts):
    def count_greedy_phrases(text: bytes) -> int:
        match_length = max(
            size for size in range(len(text) + 1) if text[:size] in reference.encode()
        )
        return 1 + count_greedy_phrases(text[max(match_length, 1) :]) if text else 0

    model = LanguageModel(
        "any",
        len(reference),
        *pack_transitions(build_suffix_automaton(reference.encode())),
    )
    assert count_phrases(*flatten_bytes(pa.array(texts)), [model])[:, 0].tolist() == [
        count_greedy_phrases(t.encode()) for t in texts
    ]


def test_phrase_counts_match_greedy_parse_for_long_texts():
    """A copy of the reference is one long phrase, and offset parses of a repeated letter never resynchronise."""
    reference = f"{generate_sentence(600, 'reference')} zzzzzzz "
    texts = [
        generate_sentence(3000, 1),
        reference,
        "z" * 9000,
        "z" * 512,
        "z" * 513,
        "?",
        f"{'z' * 2001}{generate_sentence(500, 2)}",
    ]

    def count_greedy_phrases(text: bytes) -> int:
        count = 0
        start = 0
        reference_bytes = reference.encode()
        while start < len(text):
            stop = start + 1
            while stop < len(text) and text[start : stop + 1] in reference_bytes:
                stop += 1
            count, start = count + 1, stop
        return count

    model = LanguageModel(
        "any",
        len(reference),
        *pack_transitions(build_suffix_automaton(reference.encode())),
    )
    assert count_phrases(*flatten_bytes(pa.array(texts)), [model])[:, 0].tolist() == [
        count_greedy_phrases(t.encode()) for t in texts
    ]


def test_classifies_unseen_documents_using_full_text(spark):
    train_rows = [
        (n, generate_sentence(200, n, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["aa"] * 30 + ["bb", "cc"] * 6)
    ]
    train_rows += [*EDGE_CASE_ROWS, (1, None, "dd"), (2, "1234 !", "ee")]
    models = train_languages(
        make_documents_df(spark, train_rows, "label", "rank"), max_docs=10
    )
    assert [model.lang for model in models] == list(SYLLABLES_BY_LANGUAGE)

    test_rows = [
        (n, generate_sentence(30, -n, SYLLABLES_BY_LANGUAGE[lang]).upper(), lang)
        for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 20, 1000)
    ]
    test_rows += [
        (
            0,
            f"{generate_sentence(300, 'opening')} {generate_sentence(9000, 'rest', SYLLABLES_BY_LANGUAGE['bb'])}",
            "bb",
        )
    ]
    test_rows += [
        (*row, "und") for row in [(1, None), (2, ""), (3, "12 + 3 = 15 😀")]
    ] + [(*EDGE_CASE_ROWS[5], "aa")] * 2
    for row in identify_languages(
        make_documents_df(spark, [*test_rows, *EDGE_CASE_ROWS], "score", "lang_pred"),
        models,
    ).collect():
        assert row.lang in (None, row.lang_pred)
        assert (
            (row.score == 0 and row.bits_per_byte is None)
            if row.lang_pred == "und"
            else 1 / 3 <= row.score <= 1
        )


def test_language_is_undetermined_without_models(spark):
    assert identify_languages(make_documents_df(spark, [(1, "words")]), []).select(
        "lang_pred", "score"
    ).collect() == [("und", 0)]


def test_held_out_accuracy(spark, small_dir):
    predictions = predicted_languages(spark, small_dir).join(
        read_documents(spark, small_dir), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.97
    )
