"""Test language identification on held-out documents and edge cases."""

import re

import pytest

from cashtide.llm import language
from cashtide.llm.jobs import document_languages
from cashtide.llm.language import fit_dictionaries, identify_language
from tests.compare import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, create_dataframe, generate_text

EXAMPLES = [
    (lang, generate_text(seed, 80, lang)) for lang in SYLLABLES for seed in range(30)
]
EXAMPLES += [
    (None, generate_text(0, 80)),
    ("aa", None),
    ("digits", "123"),
    *EXAMPLES[:5],
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit_dictionaries(
        create_dataframe(spark, "lang string, text string", EXAMPLES),
        max_examples=20,
        dictionary_bytes=4000,
    )


def test_dictionaries_are_bounded_and_do_not_depend_on_row_order(
    spark, dictionaries, monkeypatch
):
    reordered_df = create_dataframe(spark, "lang string, text string", EXAMPLES[::-1])
    assert set(dictionaries) == set(SYLLABLES) and all(
        len(content) <= 4001 for content in dictionaries.values()
    )
    assert (
        fit_dictionaries(reordered_df, max_examples=20, dictionary_bytes=4000)
        == dictionaries
    )
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(reordered_df)


def test_fit_ignores_duplicates_and_texts_without_letters(spark, dictionaries):
    noise_df = spark.range(200_000).selectExpr(
        "'cc'", f"IF(id % 2 = 0, string(id), '{generate_text(0, 80, 'cc')}')"
    )
    examples_df = create_dataframe(spark, "lang string, text string", EXAMPLES).union(
        noise_df
    )
    assert list(
        fit_dictionaries(examples_df, max_examples=20, dictionary_bytes=4000).items()
    ) == list(dictionaries.items())


def test_sample_size_equals_max_examples(spark):
    examples_df = create_dataframe(
        spark,
        "lang string, text string",
        [("aa", "w" * length) for length in range(1, 60)] * 3,
    )
    assert len(fit_dictionaries(examples_df, max_examples=25)["aa"].split()) == 25


def test_prediction_uses_full_text_and_rejects_low_margins(spark, dictionaries):
    cases = [(text, "und", False) for text in (None, "", " 12 ?!\u0301")]
    cases += [(generate_text("new", 40, "bb").upper(), "bb", True)] * 2
    cases += [
        (
            generate_text("head", 3000, "aa") + generate_text("rest", 40_000, "cc"),
            "cc",
            True,
        ),
        ("ελληνικό κείμενο", "aa", False),
    ]
    input_rows = [(i, case[0], "", 1) for i, case in enumerate(cases)]
    docs_df = create_dataframe(
        spark, "number int, text string, score string, `a.b` int", input_rows
    )
    result_df = identify_language(docs_df, dictionaries)
    assert result_df.columns == [
        "number",
        "text",
        "score",
        "a.b",
        "lang_pred",
        "accepted",
    ]
    rows = sorted(result_df.collect(), key=lambda row: row.number)
    assert [(row.lang_pred, row.accepted) for row in rows] == [
        case[1:] for case in cases
    ]
    assert all(
        0.02 <= row.score <= 1 if row.accepted else row.score == 0 for row in rows
    )


def test_predicts_by_smallest_compressed_size_and_scores_by_margin(spark, dictionaries):
    texts = [
        f"{generate_text(i, 30, 'aa')} {generate_text(i, 3 * i, 'bb')}"
        for i in range(20)
    ]
    compressors = language._build_compressors(tuple(dictionaries.values()))
    for row in identify_language(
        create_dataframe(spark, "text string", zip(texts)), dictionaries
    ).collect():
        words = " ".join(dict.fromkeys(re.findall(r"\w+", row.text)))
        sizes = [
            len(compressor.compress(f" {words} ".encode() + bytes(32)))
            for compressor in compressors
        ]
        smallest, second_smallest = sorted(sizes)[:2]
        assert (row.lang_pred, row.score) == (
            list(dictionaries)[sizes.index(smallest)],
            1 - smallest / second_smallest,
        )


def test_handles_empty_training_set_and_empty_input(spark, dictionaries):
    empty_df = create_dataframe(spark, "lang string, text string", [])
    result_df = identify_language(
        create_dataframe(spark, "text string", [("word",)]), fit_dictionaries(empty_df)
    )
    assert collect_sorted_rows(result_df) == [("word", "und", 0, False)]
    assert identify_language(empty_df, dictionaries).collect() == []


def test_accuracy_on_held_out_documents(spark, sample_books):
    labels_df = spark.read.parquet(f"{sample_books}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, sample_books)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    is_correct = held_out.lang == held_out.lang_pred
    assert (
        is_correct.mean() > 0.97
        and held_out.accepted.mean() > 0.95
        and is_correct[held_out.accepted].mean() > 0.99
    )


def test_held_out_labels_do_not_leak(spark, small_books, tmp_path):
    relabel_expr = "IF(crc32(string(doc_id)) % 5 = 0, 'zz', lang) AS lang"
    docs_df = spark.read.parquet(f"{small_books}/documents.parquet")
    docs_df.selectExpr("doc_id", "text", relabel_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(document_languages(spark, small_books))
