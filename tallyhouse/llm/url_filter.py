"""Rule-based URL filtering, with a character n-gram classifier as a fallback when no rule matches.

One Markov model is trained on URLs that the rules allow and another on URLs they block. Both
interpolate all n-gram orders up to a limit using Witten-Bell smoothing. A URL's score is its
per-character log-likelihood ratio. Platt scaling converts the score to a block probability; it is
fitted on a held-out fifth of the rule-labeled URLs, scored by models trained without them.

Counting, smoothing and scoring use only built-in Spark functions and cover every URL.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import tanh
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.functions.sql import exprs, quote
from tallyhouse.llm.runtime import store
from tallyhouse.llm.text import lower_ascii
from tallyhouse.operators.skew import broadcast_if_small

NGRAM_ORDER = 5
NUM_FOLDS = 5
# Printable ASCII without uppercase and with all digits mapped to 0, plus an unknown symbol and the padding space.
ALPHABET_SIZE = 94 - 26 - 9 + 2
# Log-likelihoods are summed as integer multiples of this value, so results do not depend on row order.
RESOLUTION = 1e-6
CALIBRATION_STEPS = 50

# Training data filter for each model. The trial models exclude the calibration fold.
_MODEL_FILTERS = {
    "allowed": "allowed",
    "blocked": "blocked",
    "trial_allowed": "allowed AND NOT held_out",
    "trial_blocked": "blocked AND NOT held_out",
}


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` (lowercase) or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    *,
    order: int = NGRAM_ORDER,
    block_above: float = 0.5,
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`) by its longest matching rule, falling back to the models.

    A null URL, or one without `://`, has an empty host and path. Block rules take precedence over
    allow rules of equal length. Duplicate rows get the same result and count once in training. If no
    URL matches a rule, nothing is blocked. Rules compile into a single expression, which scales to
    a few hundred rules.

    Returns:
        `page_id`, `host`, `path`, `rule` (host and path, or null), `verdict` (allow or block), and
        the models' `score` and `block_probability`, which are populated even when a rule matches.
    """
    normalized_url = f"regexp_replace(regexp_replace(lower(ifnull(url, '')), '[0-9]', '0'), '[^!-~]', {quote(chr(127))})"
    labeled = store(
        apply_rules(pages, rules).selectExpr(
            "* EXCEPT (url)",
            f"{normalized_url} AS symbols",
            "unhex(md5(symbols)) AS shape",
        )
    )
    distinct_urls = store(
        labeled.groupBy("shape", "symbols")
        .agg(
            *exprs(
                "any(ruling <=> 'allow') AS allowed",
                "any(ruling <=> 'block') AS blocked",
            )
        )
        .selectExpr("*", f"pmod(xxhash64(shape), {NUM_FOLDS}) = 0 AS held_out")
    )
    padded = f"concat(repeat(' ', {order - 1}), symbols, ' ')"
    ngrams = distinct_urls.selectExpr(
        "* EXCEPT (symbols)",
        f"explode(regexp_extract_all({padded}, '(?=(.{{{order}}}))', 1)) AS gram",
    )
    scores = store(
        ngrams.join(
            broadcast_if_small(store(_compute_log_likelihood_ratios(ngrams, order))),
            "gram",
        )
        .groupBy("shape", "allowed", "blocked", "held_out")
        .agg(
            *exprs(
                *(
                    f"sum({name}) / count(*) * {RESOLUTION} AS {name}"
                    for name in ("score", "trial_score")
                )
            )
        )
    )
    slope, intercept = _calibrate(scores.filter("held_out AND (allowed OR blocked)"))
    probability = f"(1 + tanh(({slope!r}D * score + {intercept!r}D) / 2)) / 2"
    return labeled.join(
        broadcast_if_small(scores.select("shape", "score")), "shape"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        f"ifnull(ruling, IF({probability} > {block_above}, 'block', 'allow')) AS verdict",
        "score",
        f"{probability} AS block_probability",
    )


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's `page_id`, `url`, `host` and `path`, with the best matching `rule` and `ruling`, if any."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule must allow or block")
    host, path = (
        f"regexp_extract(ifnull(url, ''), '://([^/?#]*)([^?#]*)', {group})"
        for group in (1, 2)
    )
    when_clauses = "".join(
        f"""WHEN endswith(concat('.', host), {quote("." + rule.host)}) AND startswith(path, {quote(rule.path)})
            THEN array({quote(rule.host + rule.path)}, {quote(rule.verdict)}) """
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    )
    return (
        pages.selectExpr(
            "page_id", "url", f"{lower_ascii(host)} AS host", f"{path} AS path"
        )
        .selectExpr(
            "*",
            f"CASE {when_clauses} WHEN true THEN CAST(NULL AS array<string>) END AS fit",
        )
        .selectExpr("* EXCEPT (fit)", "fit[0] AS rule", "fit[1] AS ruling")
    )


def _compute_log_likelihood_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the blocked-to-allowed log-likelihood ratio of each n-gram's last character given its context.

    N-grams are pre-aggregated before the shuffle. After that, the alphabet size bounds every group.
    """
    counts = ngrams.groupBy("gram").agg(
        *exprs(
            *(
                f"count_if({condition}) AS {name}"
                for name, condition in _MODEL_FILTERS.items()
            )
        )
    )
    suffixes = store(counts).selectExpr(
        "*", f"explode(transform(sequence(1, {order}), n -> right(gram, n))) AS ending"
    )
    context_window = "OVER (PARTITION BY left(ending, length(ending) - 1))"
    statistics = ", ".join(
        f"struct({name} AS seen, sum({name}) {context_window} AS total, count_if({name} > 0) {context_window} AS kinds) AS {name}"
        for name in _MODEL_FILTERS
    )
    suffix_stats = (
        suffixes.groupBy("ending")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in _MODEL_FILTERS)))
        .selectExpr("ending", f"struct(length(ending) AS n, {statistics}) AS level")
    )

    def likelihood_expr(model: str) -> str:
        count, total, n_types = (
            f"level.{model}.{field}" for field in ("seen", "total", "kinds")
        )
        smoothed = f"IF({total} = 0, shorter, ({count} + {n_types} * shorter) / ({total} + {n_types}))"
        return (
            f"aggregate(levels, 1D / {ALPHABET_SIZE}, (shorter, level) -> {smoothed})"
        )

    def log_ratio_expr(blocked_model: str, allowed_model: str) -> str:
        return f"bigint(rint(ln({likelihood_expr(blocked_model)} / {likelihood_expr(allowed_model)}) / {RESOLUTION}))"

    return (
        suffixes.select("gram", "ending")
        .join(store(suffix_stats), "ending")
        .groupBy("gram")
        .agg(*exprs("sort_array(collect_list(level)) AS levels"))
        .selectExpr(
            "gram",
            f"{log_ratio_expr('blocked', 'allowed')} AS score",
            f"{log_ratio_expr('trial_blocked', 'trial_allowed')} AS trial_score",
        )
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the block log-odds using Newton's method on a score histogram.

    Smoothing bounds scores by roughly `order` times the log of the corpus size, which limits the number of bins.
    """
    bins = sorted(
        held_out.groupBy(*exprs("round(trial_score, 2) AS score"))
        .agg(*exprs("count_if(allowed) AS allowed", "count_if(blocked) AS blocked"))
        .collect()
    )
    # Platt's targets lie strictly between 0 and 1, which keeps the fit finite when the classes are separable.
    allow_target = 1 / (sum(row.allowed for row in bins) + 2)
    block_target = 1 - 1 / (sum(row.blocked for row in bins) + 2)
    slope = intercept = 0.0
    for _ in range(CALIBRATION_STEPS):
        grad_slope = 0.0
        grad_intercept = 0.0
        hess_ss = 1e-3
        hess_si = 0.0
        hess_ii = 1e-3
        for score, n_allowed, n_blocked in bins:
            probability = (1 + tanh((slope * score + intercept) / 2)) / 2
            error = n_allowed * (probability - allow_target) + n_blocked * (
                probability - block_target
            )
            weight = (n_allowed + n_blocked) * probability * (1 - probability)
            grad_slope = grad_slope + error * score
            grad_intercept = grad_intercept + error
            hess_ss = hess_ss + weight * score**2
            hess_si = hess_si + weight * score
            hess_ii = hess_ii + weight
        determinant = hess_ss * hess_ii - hess_si**2
        slope -= (hess_ii * grad_slope - hess_si * grad_intercept) / determinant
        intercept -= (hess_ss * grad_intercept - hess_si * grad_slope) / determinant
    return slope, intercept
