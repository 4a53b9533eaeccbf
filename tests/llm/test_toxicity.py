"""All abusive text in these tests is synthetic."""

from __future__ import annotations

import random
import zlib
from math import exp, sqrt

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docketmill.llm import queries
from docketmill.llm.folding import TextNormaliser
from docketmill.llm.lexicon_fitting import fit_lexicon
from docketmill.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    drop_toxic,
    score_documents,
)
from tests.helpers import assert_rows, listed, get_physical_plan, table
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    "disguise",
    [
        "STUPID",
        "5tup1d",
        "$tup!d",
        "ѕtuрid",
        "ｓｔｕｐｉｄ",
        "stüpíd",
        "stu\u200bpid",
        "!stupid!!",
    ],
)
def test_normalises_obfuscated_spellings(disguise):
    assert TextNormaliser().words(disguise) == ["stupid"]


def test_standalone_numbers_and_trailing_symbols_are_not_mapped_to_letters():
    assert TextNormaliser().words("room 455 costs$$$ a55") == ["room", "costs", "ass"]


@given(st.lists(st.sampled_from(["a", "b", "ab", "ba", "abb"]), max_size=12))
def test_lexicon_matcher_agrees_with_brute_force_search(words):
    matched_terms, _ = LexiconMatcher(
        Lexicon({"a": 1, "ab*": 1, "b a": 1, "b+": 1}, ["a b a"])
    ).find(" ".join(words))
    allowed_spans = [
        range(i, i + 3)
        for i in range(len(words))
        if words[i : i + 3] == ["a", "b", "a"]
    ]
    spans = [(0, i, i) for i, word in enumerate(words) if word == "a"]
    spans += [(1, i, i) for i, word in enumerate(words) if word.startswith("ab")]
    spans += [
        (2, i, i + 1) for i in range(len(words)) if words[i : i + 2] == ["b", "a"]
    ]
    spans += [(3, i, i) for i, word in enumerate(words) if word == "ba"]
    assert sorted(matched_terms) == [
        term
        for term, start, end in spans
        if not any(start in span and end in span for span in allowed_spans)
    ]


def test_score_normalises_hits_by_document_length():
    lexicon = Lexicon({"trash": 4.0, "idiot*": 6.0}, ["trash can"], bias=-5.0)
    docs = documents(
        (1, "1d10ts, what trash"),
        (2, "The trash\ncan, retrashed"),
        (3, f"{generate_text(1, 799)} idiot"),
    )
    scored_df = score_documents(docs, lexicon)
    logits = [-5 + 10 / sqrt(1.03), -5, -5 + 6 / 3]
    assert listed(scored_df.orderBy("doc_id"), "score") == pytest.approx(
        [1 / (1 + exp(-logit)) for logit in logits]
    )
    assert_rows(scored_df, "doc_id hits", (1, 2), (2, 0), (3, 1))
    assert "Exchange" not in get_physical_plan(scored_df)


def test_drop_toxic_preserves_edge_case_rows_and_input_columns():
    docs = with_conflicting_columns(
        documents(*EDGE_CASE_ROWS, (99, "you stupid l0ser", "a"))
    )
    filtered_df = drop_toxic(docs)
    assert filtered_df.columns == docs.columns
    assert_rows(filtered_df, "doc_id text source", *EDGE_CASE_ROWS)
    assert (
        score_documents(docs).count() == len(EDGE_CASE_ROWS) + 1
        and drop_toxic(documents()).isEmpty()
    )


def test_fit_lexicon_learns_new_stems_without_overfitting_to_duplicates():
    suffixes = "ax ek ip od uf".split()
    toxic_texts = [
        f"{generate_text(n, 30)} grobnu{suffixes[n % 5]} grobnu{suffixes[n % 3]}"
        for n in range(30)
    ]
    near_duplicates = [f"harmless passenger grobnuax grobnuek {n}" for n in range(200)]
    texts = [
        *toxic_texts,
        *near_duplicates,
        *(generate_text(n, 30) for n in range(100, 400)),
    ]
    labels = table(
        [(n, int(n < 230)) for n in range(530)] + [(None, 1), (5, None)],
        doc_id="bigint",
        toxic="int",
    )
    lexicon = fit_lexicon(
        with_conflicting_columns(documents(*enumerate(texts))), labels
    )
    unseen_docs = documents(
        (1, "gr0bnuzz grobnuyy"), (2, "harmless passenger"), (3, "you stupid idiot")
    )
    assert_rows(drop_toxic(unseen_docs, lexicon), "doc_id", 2)


def test_fit_lexicon_returns_default_for_single_class_labels():
    assert (
        fit_lexicon(
            documents(*EDGE_CASE_ROWS),
            table([(1, 1), (5, 1)], doc_id="bigint", toxic="int"),
        )
        == ENGLISH_LEXICON
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(data_root / "sf0.1", "labels")
    }
    rows = queries.toxicity_scores(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    tp, fn, fp = map(pairs.count, [(1, 1), (1, 0), (0, 1)])
    # Label noise keeps recall below 1: about 1 in 15 sample texts labelled toxic contains no abuse.
    assert tp / (tp + fp) >= 0.97 and tp / (tp + fn) >= 0.9


@pytest.mark.parametrize(
    ("letters", "insult"),
    [("山水天地人日月木火土金风云雨花草", "蠢货"), ("bdkmnrsvaeu", "zoxgropt")],
)
def test_fit_lexicon_learns_terms_in_unsegmented_text(letters, insult):
    rng = random.Random(0)
    texts = [
        (insult * (n % 4 == 0)).join(
            "".join(rng.choices(letters, k=40)) for _ in range(2)
        )
        for n in range(400)
    ]
    labels = table(
        [(n, int(n % 4 == 0)) for n in range(300)], doc_id="bigint", toxic="int"
    )
    docs = documents(*enumerate(texts))
    assert_rows(
        drop_toxic(docs, fit_lexicon(docs, labels)),
        "doc_id",
        *(n for n in range(400) if n % 4),
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    flipped_label_sql = (
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic) AS toxic"
    )
    labels.selectExpr("doc_id", flipped_label_sql).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    expected = listed(queries.toxicity_scores(spark, str(data_root / "sf0.01")))
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), "*", *expected)
