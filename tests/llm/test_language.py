from __future__ import annotations

import numpy as np
import pytest

from docketmill.llm import queries
from docketmill.llm.corpus import read_corpus_table
from docketmill.llm.language import identify_languages
from docketmill.llm.language_model import fit_language_model, log_likelihoods
from tests.helpers import assert_rows, listed, table
from tests.llm.samples import documents, read_table_rows, with_conflicting_columns

ENGLISH_TEXT = "the court heard the case and then the judge wrote that nothing was wrong with the hotel"
GERMAN_TEXT = "das gericht hörte den fall und dann schrieb die richterin dass im hotel nichts falsch war"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH_TEXT, None, "en"),
        (2, GERMAN_TEXT, None, "de"),
        (3, None, None, "de"),
        (4, "unlabelled", None, None),
    ]
    return fit_language_model(documents(*rows))


def make_pages_df(*rows: tuple):
    return with_conflicting_columns(
        table(rows, page_id="bigint", url="string", html="string")
    )


def test_each_signal_determines_language_when_others_are_absent(model, no_broadcast):
    context_rows = [
        (0, f"https://www.a.test/{i}", f"<p>{GERMAN_TEXT}</p>") for i in range(20)
    ]
    context_rows += [
        (0, f"https://b.test/{i}", f"<p>{ENGLISH_TEXT}</p>") for i in range(30)
    ]
    boilerplate = f"<script>{GERMAN_TEXT * 9}</script><nav>{GERMAN_TEXT * 9}</nav>"
    cases = [
        (1, "https://WWW.a.test:8080/", "<p>2020</p>", "de"),
        (2, "https://new.a.test/", "", "de"),
        (3, "https://b.test/", "hotel", "en"),
        (4, "https://unseen.at/", None, "de"),
        (5, None, "<HTML LANG='DE-ch'>", "de"),
        (6, None, '<meta content="de" http-equiv="Content-Language">', "de"),
        (
            7,
            "https://www.a.test/",
            f'<html lang="de">{boilerplate}{ENGLISH_TEXT}',
            "en",
        ),
        (8, "no address", f"{GERMAN_TEXT} " * 10_000 + "<!--" + "<a " * 10_000, "de"),
        *[(None, None, None, "und")] * 2,
    ]
    actual = (
        identify_languages(
            make_pages_df(*context_rows, *(row[:3] for row in cases)), model
        )
        .filter("NOT page_id <=> 0")
        .collect()
    )
    assert sorted(((row.page_id or 99, row.lang) for row in actual)) == [
        (row[0] or 99, row[3]) for row in cases
    ]
    assert all(sum(row.posterior.values()) == pytest.approx(1) for row in actual)


def test_unreliable_declared_language_is_downweighted(model):
    context_rows = [(0, None, f'<html lang="en">{GERMAN_TEXT}')] * 100 + [
        (0, None, ENGLISH_TEXT)
    ] * 100
    result_df = identify_languages(
        make_pages_df(*context_rows, (1, None, '<html lang="en">')), model
    )
    assert_rows(
        result_df.filter("page_id = 1"),
        "lang declared_lang text_lang",
        ("de", "en", None),
    )


def test_handles_empty_input_and_empty_training_data(model):
    assert identify_languages(make_pages_df(), model).isEmpty()
    result_df = identify_languages(
        make_pages_df((1, "https://a.de/", ENGLISH_TEXT)),
        fit_language_model(documents()),
    )
    assert_rows(result_df, "lang confidence", ("und", 0.0))


def test_identifies_language_of_held_out_documents_from_text(spark, data_root):
    docs_df = read_corpus_table(spark, str(data_root / "sf0.01"), "documents")
    held_out_df = docs_df.filter("doc_id % 3 = 0")
    pages_df = held_out_df.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    predictions = set(
        listed(
            identify_languages(
                pages_df, fit_language_model(docs_df.filter("doc_id % 3 > 0"))
            ),
            "page_id lang",
        )
    )
    assert len(predictions & set(listed(held_out_df, "doc_id lang"))) >= 0.98 * len(
        predictions
    )


def test_page_languages_mostly_match_url_path(spark, data_root):
    expected = {
        (page["page_id"], page["url"].split("/")[3])
        for page in read_table_rows(data_root / "sf0.01", "pages")
    }
    predictions = set(
        listed(queries.page_languages(spark, str(data_root / "sf0.01")), "page_id lang")
    )
    assert len(predictions) == len(expected) and len(
        predictions & expected
    ) >= 0.98 * len(predictions)


def test_boilerplate_removal_requires_exact_tag_name_and_closing_tag(model):
    html_prefixes = [
        "<nav-menu>",
        "<footer>",
        "<aside class='a'>" * 5000,
        f"<nav>{ENGLISH_TEXT * 5}</nav >",
        "<styled>",
    ]
    result_df = identify_languages(
        make_pages_df(
            *(
                (1, "https://a.uk/", f"{prefix}{GERMAN_TEXT}")
                for prefix in html_prefixes
            )
        ),
        model,
    )
    assert_rows(result_df, "lang", *["de"] * 5)


def test_unsupported_language_is_undetermined(model):
    rows = [
        (1, "https://a.ru/", '<html lang="ru">суд рассмотрел это дело'),
        (2, "https://a.de/", "裁判所は事件を審理した"),
    ]
    assert_rows(
        identify_languages(
            make_pages_df(*rows, (3, "https://a.jp/", '<html lang="ja">')), model
        ),
        "lang",
        *["und"] * 3,
    )


def test_posteriors_match_reference(model):
    hosts = ["a.x.de", "b.x.de", "a.y.de", "a.x.com", "a.x.ru"]
    texts = ["", "hotel", "the", "das", "und then", "я"]
    rows = [
        (hosts[i % 5], ["", "en", "de", "ru"][i % 4], texts[i % 6]) for i in range(45)
    ]
    scores = listed(
        table((row[2:] for row in rows), text="string").select(
            log_likelihoods("text", model)
        )
    )
    likelihoods = np.exp(scores)
    soft_counts = (
        likelihoods
        / likelihoods.sum(axis=1, keepdims=True)
        * (likelihoods.min(axis=1, keepdims=True) < 1)
    )
    global_prior = (1 + soft_counts.sum(axis=0)) / (3 + soft_counts.sum())

    def compute_hint_prior(lang: str, hint_weight: float) -> np.ndarray:
        one_hot = np.array([lang == "de", lang == "en", lang == "ru"])
        return (
            (1 - hint_weight) * global_prior + hint_weight * one_hot
            if one_hot.any()
            else global_prior
        )

    def update_prior(prior: np.ndarray, page_id: int, group_key) -> np.ndarray:
        leave_one_out_counts = [
            soft_counts[i]
            for i, row in enumerate(rows)
            if i != page_id and group_key(row) == group_key(rows[page_id]) != ""
        ]
        return (weights := sum(leave_one_out_counts) + 10 * prior) / weights.sum()

    page_rows = (
        (i, f"https://{host}/", f'<html lang="{lang}">{text}')
        for i, (host, lang, text) in enumerate(rows)
    )
    for page_id, posterior in listed(
        identify_languages(make_pages_df(*page_rows), model), "page_id posterior"
    ):
        prior = compute_hint_prior(rows[page_id][0][4:], 0.7)
        for suffix_start in (4, 2, 0):
            prior = update_prior(prior, page_id, lambda row: row[0][suffix_start:])
        weights = (
            prior
            * update_prior(
                compute_hint_prior(rows[page_id][1], 0.9), page_id, lambda row: row[1]
            )
            / global_prior
            * likelihoods[page_id]
        )
        assert [posterior[lang] for lang in ("de", "en", "und")] == pytest.approx(
            weights / weights.sum()
        )
