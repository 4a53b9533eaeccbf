"""Language identification for web pages by Bayesian fusion of four signals.

    P(language | page)  ~  P(text | language) * P(declared | language) * P(language | host)

The host prior is smoothed hierarchically, from the whole crawl to the top-level domain (TLD), the domain and the host.
A country-code TLD also shifts the prior towards that country's languages. The reliability of a declared language is
learnt in the same way, so a template that always declares "en" gets little weight. All these tables are grouped sums
of the text-only posteriors of every page. Each page is excluded from its own priors (leave-one-out).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.language_model import UNDETERMINED, LanguageModel, log_likelihoods
from docketmill.llm.urls import normalize_host, url_host
from docketmill.operators.skew import join_lookup
from docketmill.runtime import materialize, spread

# The country-code TLDs in which each language is predominant.
COUNTRY_SUFFIXES = {
    "de": "at ch de li",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "be ca ch fr lu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}

# Pseudo-count: the number of pages a group needs to outweigh its parent's prior.
_PRIOR_STRENGTH = 10.0

# Prior probabilities that a declared language is correct, and that a page's language matches its country-code TLD.
_DECLARATION_WEIGHT = 0.9
_COUNTRY_WEIGHT = 0.7

_HOST_LEVELS = ("suffix", "domain", "host")

# As in a browser, an unclosed comment, script or style hides the rest of the page. Other elements do not.
_NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)(?=[\s/>]).*?(?:</\1\s*+>|\z)"
    r"|<(nav|footer|aside)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*+>"
)
_MARKUP_PATTERN = r"<[!/A-Za-z][^<>]*+>|&#?\w{1,10};"
_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?\s*+([a-z]{2,3})(?![a-z])""",
)


def extract_visible_text(html: Column | str) -> Column:
    """Return a page's text without markup, scripts, styles, comments, navigation, sidebars and footers."""
    return F.regexp_replace(
        F.regexp_replace(or_empty(html), _NON_CONTENT_PATTERN, " "),
        _MARKUP_PATTERN,
        " ",
    )


def extract_declared_language(html: Column | str) -> Column:
    """Return the primary language subtag of the ``html`` tag, falling back to Content-Language, or an empty string."""
    matches = [
        F.nullif(F.regexp_extract(or_empty(html), pattern, 1), F.lit(""))
        for pattern in _DECLARATION_PATTERNS
    ]
    return F.lower(F.coalesce(*matches, F.lit("")))


def _extract_host_levels(host: Column) -> list[Column]:
    """Return the suffix, domain and host columns. Under a suffix such as co.uk, a domain has three labels."""
    has_compound_suffix = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}\z")
    domain = F.when(has_compound_suffix, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )
    return [
        F.substring_index(host, ".", -1).alias("suffix"),
        domain.alias("domain"),
        host.alias("host"),
    ]


def _normalise_weights(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        lambda a, b: a + b,
        lambda total: F.transform(weights, lambda x: x / total),
    )


def _adjust_prior(prior: Column, mask: Column, weight: float) -> Column:
    """Shift a fraction ``weight`` of the prior's probability mass to the languages selected by ``mask``, if any."""
    target_probs = _normalise_weights(
        F.transform(mask, lambda flag: flag.cast("double"))
    )
    adjusted = F.zip_with(
        prior,
        target_probs,
        lambda prob, target_prob: (1 - weight) * prob + weight * target_prob,
    )
    return F.when(F.array_contains(mask, True), adjusted).otherwise(prior)


def _dirichlet_smooth(parent: Column, level: str) -> Column:
    """Return the leave-one-out Dirichlet posterior mean of the page's group at ``level``, or ``parent`` if no group."""
    other_votes = F.zip_with(
        f"{level}_votes",
        "votes",
        lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
    )
    has_group = (F.col(level) != "").cast("double")
    return _normalise_weights(
        F.zip_with(
            other_votes,
            parent,
            lambda votes, prob: has_group * votes + _PRIOR_STRENGTH * prob,
        )
    )


def _extract_page_signals(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Extract per-page signals. ``votes`` is the text-only posterior, or all zeros if the text is uninformative."""
    signals = spread(pages.select("page_id", "url", "html")).select(
        "page_id",
        *_extract_host_levels(normalize_host(url_host("url"))),
        extract_declared_language("html").alias("declared"),
        log_likelihoods(extract_visible_text("html"), model).alias("text"),
    )
    is_informative = (F.array_min("text") < 0).cast("double")
    votes = F.transform(
        _normalise_weights(F.transform("text", F.exp)),
        lambda prob: is_informative * prob,
    )
    return materialize(signals.withColumn("votes", votes))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(page_id, lang, confidence, text_lang, declared_lang, host, posterior)`` per ``(page_id, url, html)``.

    Null or empty HTML, or a missing URL, contributes no signal. If all four signals are missing or the model is empty,
    ``lang`` is "und" and ``confidence`` is 0. Pages in a language the model does not support also get "und". Ties are
    broken by language code. Duplicate rows each get a result and a vote, and empty input gives empty output. Pages
    are never truncated. Only a few numbers per page are shuffled, and hot hosts are salted.
    """
    languages = model.languages
    signals = _extract_page_signals(pages, model)
    language_codes = F.lit(list(languages)).cast("array<string>")
    vote_sums = F.array([F.sum(F.col("votes")[i]) for i in range(len(languages))]).cast(
        "array<double>"
    )
    totals = [
        1 + (votes or 0) for votes in signals.agg(vote_sums, F.count("*")).first()[0]
    ]
    global_prior = F.lit([total / sum(totals) for total in totals]).cast(
        "array<double>"
    )

    enriched = signals
    for level in (*_HOST_LEVELS, "declared"):
        group_votes = materialize(
            signals.groupBy(level).agg(vote_sums.alias(f"{level}_votes"))
        )
        enriched = join_lookup(enriched, group_votes, level, like=signals)

    def build_language_mask(
        matches_language: Callable[[str], Column], has_signal: Column
    ) -> Column:
        """Flag the languages a signal matches. Unsupported languages map to ``UNDETERMINED``."""
        matches = [matches_language(language) for language in languages[:-1]]
        is_unsupported = has_signal & ~reduce(or_, matches, F.lit(False))
        return F.array([*matches, is_unsupported][: len(languages)]).cast(
            "array<boolean>"
        )

    suffix = F.col("suffix")
    country_tlds = " ".join(COUNTRY_SUFFIXES.values()).split()
    country_mask = build_language_mask(
        lambda language: suffix.isin(COUNTRY_SUFFIXES.get(language, "").split()),
        suffix.isin(country_tlds),
    )
    host_prior = reduce(
        _dirichlet_smooth,
        _HOST_LEVELS,
        _adjust_prior(global_prior, country_mask, _COUNTRY_WEIGHT),
    )
    declared_mask = build_language_mask(
        lambda language: F.col("declared") == language, F.col("declared") != ""
    )
    declared_posterior = _dirichlet_smooth(
        _adjust_prior(global_prior, declared_mask, _DECLARATION_WEIGHT), "declared"
    )
    # By Bayes' rule, P(declared | language) is proportional to P(language | declared) / P(language).
    declared_likelihood = F.zip_with(
        declared_posterior,
        global_prior,
        lambda conditional, marginal: conditional / marginal,
    )
    prior = F.zip_with(host_prior, declared_likelihood, lambda a, b: a * b)
    weighted = enriched.withColumn(
        "weights",
        F.zip_with(prior, "text", lambda prob, log_lik: prob * F.exp(log_lik)),
    )
    scored = weighted.withColumn("posterior", _normalise_weights(F.col("weights")))

    def get_top_language(probs_col: str) -> Column:
        return F.get(
            language_codes,
            (F.array_position(probs_col, F.array_max(probs_col)) - 1).cast("int"),
        )

    has_text = F.array_max("votes") > 0
    has_any_signal = has_text | (F.col("declared") != "") | (F.col("host") != "")
    return scored.select(
        "page_id",
        F.coalesce(
            F.when(has_any_signal, get_top_language("posterior")), F.lit(UNDETERMINED)
        ).alias("lang"),
        F.coalesce(F.when(has_any_signal, F.array_max("posterior")), F.lit(0.0)).alias(
            "confidence"
        ),
        F.when(has_text, get_top_language("votes")).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
        "host",
        F.map_from_arrays(language_codes, "posterior").alias("posterior"),
    )
