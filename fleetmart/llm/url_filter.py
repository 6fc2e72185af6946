"""Rule-based URL filtering that falls back to the likelihood ratio of two character-level language models.

One variable-order Markov model is trained on the URLs that the rules allow, and one on those that they block.
Counting, smoothing and scoring are all DataFrame operations, so the models may be as large as the data.
"""

from collections.abc import Sequence
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr, regexp_extract, translate

from fleetmart.errors import ParameterError
from fleetmart.functions.frames import aggregate, add_columns, project
from fleetmart.functions.text import quote
from fleetmart.llm.corpus import character_count, fixed_width_substring, to_fixed_width
from fleetmart.operators.joins import lookup_join
from fleetmart.sources.scratch import Materializer, materialize, workspace

VERDICTS = ("allow", "block")
ALPHABET_SIZE = 256
CALIBRATION_FOLDS = 5
STEPS_PER_NAT = 256
MAX_THRESHOLD_NATS = 8

_BEFORE_START, _AFTER_END = "chr(2)", "chr(3)"
_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the longest matching `rule` and its `verdict` (null if none).

    Block rules win ties on length. A null URL, or one without `://`, has an empty host and path.
    """
    if any(rule.verdict not in VERDICTS for rule in rules):
        raise ParameterError(f"a rule's verdict must be one of {VERDICTS}")
    host = translate(
        regexp_extract("url", _HOST_PATH_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.withColumns(
        {"host": host, "path": regexp_extract("url", _HOST_PATH_PATTERN, 2)}
    )
    ranked = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )

    def build_case_expr(values: list[str]) -> str:
        conds = (
            f"endswith('.' || host, {quote('.' + r.host)}) AND startswith(path, {quote(r.path)})"
            for r in ranked
        )
        branches = " ".join(
            f"WHEN {cond} THEN {quote(value)}" for cond, value in zip(conds, values)
        )
        return f"CASE {branches} END" if ranked else "string(NULL)"

    outputs = {
        "rule": [rule.host + rule.path for rule in ranked],
        "verdict": [rule.verdict for rule in ranked],
    }
    return parsed.fillna("", ["host", "path"]).withColumns(
        {k: expr(build_case_expr(v)) for k, v in outputs.items()}
    )


def _extract_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Return one n-gram row per URL character and end marker, with the preceding `order` characters as context."""
    padded = add_columns(
        urls,
        wide=to_fixed_width(f"repeat({_BEFORE_START}, {order}) || url || {_AFTER_END}"),
    )
    exploded = add_columns(
        padded, place=f"explode(sequence(0, {character_count('wide')} - {order + 1}))"
    )
    return project(
        exploded,
        "url_key",
        "teaches",
        gram=fixed_width_substring("wide", "place", order + 1),
    )


def _compute_log_ratios(
    ngrams: DataFrame, order: int, checkpoint: Materializer
) -> DataFrame:
    """Return the allow-to-block log-likelihood ratio of the last character of each distinct n-gram.

    Witten-Bell smoothing gives the shorter context more weight when more distinct characters follow the longer one,
    and backs off entirely for unseen contexts. The effective order therefore varies from character to character.
    """
    counts = checkpoint(
        aggregate(
            ngrams,
            ["gram"],
            **{label: f"count_if(teaches = '{label}')" for label in VERDICTS},
        )
    )
    suffixes = add_columns(
        add_columns(counts, memory=f"explode(sequence(0, {order}))"),
        context=fixed_width_substring("gram", f"{order} - memory", "memory"),
        symbol=fixed_width_substring("gram", order, 1),
    )
    transitions = checkpoint(
        aggregate(
            suffixes,
            ["context", "symbol"],
            **{label: f"sum({label})" for label in VERDICTS},
        )
    )
    contexts = aggregate(
        transitions,
        ["context"],
        **{f"{label}_total": f"sum({label})" for label in VERDICTS},
        **{f"{label}_kinds": f"count_if({label} > 0)" for label in VERDICTS},
    )
    stats = lookup_join(
        suffixes.drop(*VERDICTS),
        lookup_join(transitions, contexts, "context"),
        ["context", "symbol"],
    )
    fields = ", ".join(f"{label}, {label}_total, {label}_kinds" for label in VERDICTS)
    backoff_chains = aggregate(
        stats, ["gram"], steps=f"sort_array(collect_list(struct(memory, {fields})))"
    )

    def build_log_prob_expr(label: str) -> str:
        smoothed = f"try_divide(step.{label} + step.{label}_kinds * shorter, step.{label}_total + step.{label}_kinds)"
        return f"ln(aggregate(steps, 1D / {ALPHABET_SIZE}, (shorter, step) -> coalesce({smoothed}, shorter)))"

    return project(
        backoff_chains, "gram", log_ratio=" - ".join(map(build_log_prob_expr, VERDICTS))
    )


def _calibrate_threshold(held_out: DataFrame) -> float:
    """Return the blocking threshold that minimizes the balanced error rate, preferring the closest to 0 on ties."""
    steps = range(
        -MAX_THRESHOLD_NATS * STEPS_PER_NAT, MAX_THRESHOLD_NATS * STEPS_PER_NAT + 1
    )
    binned = add_columns(
        held_out,
        step=f"least(greatest(floor(score * {STEPS_PER_NAT}), {steps[0]}), {steps[-1]})",
    )
    counts = {
        (verdict, step): count
        for verdict, step, count in binned.groupBy("verdict", "step").count().collect()
    }
    allowed, blocked = (
        [0, *accumulate(counts.get((label, step), 0) for step in steps)]
        for label in VERDICTS
    )
    errors = (
        fp * blocked[-1] + (blocked[-1] - tp) * allowed[-1]
        for fp, tp in zip(allowed, blocked)
    )
    return min(zip(errors, map(abs, steps), steps))[2] / STEPS_PER_NAT


def score_urls(examples: DataFrame, order: int = 5) -> tuple[DataFrame, float]:
    """Score each distinct `url` by its allow-to-block log-likelihood ratio, and calibrate a threshold.

    The `score` is in nats per character. The models are trained on distinct URLs with a `verdict`, with one in
    five held out for calibration. If either verdict is missing from the training set, no URL is scored.
    """
    urls = aggregate(
        examples.filter("url IS NOT NULL"), ["url"], verdict="max(verdict)"
    )
    urls = add_columns(
        urls,
        url_key="xxhash64(url)",
        teaches=f"IF(pmod(url_key, {CALIBRATION_FOLDS}) > 0, verdict, NULL)",
    )
    with workspace(examples.sparkSession) as checkpoint:
        urls = checkpoint(urls)
        if urls.agg(count_distinct("teaches")).first()[0] < len(VERDICTS):
            return project(examples.filter("false"), "url", score="double(NULL)"), 0.0
        ngrams = _extract_ngrams(urls, order)
        scores = aggregate(
            lookup_join(ngrams, _compute_log_ratios(ngrams, order, checkpoint), "gram"),
            ["url_key"],
            score="avg(log_ratio)",
        )
        scored = materialize(urls.join(scores, "url_key"))
    return scored.select("url", "score"), _calibrate_threshold(
        scored.filter("verdict IS NOT NULL AND teaches IS NULL")
    )


def classify_urls(pages: DataFrame, rules: Sequence[Rule], order: int = 5) -> DataFrame:
    """Add `host`, `path`, `rule`, `score` and `verdict` to every row, falling back to the models if no rule matches.

    The models block URLs that score strictly below the calibrated threshold and allow the rest, including those
    with a null score, such as null URLs. Duplicate rows are preserved and get the same verdict.
    """
    with_rules = apply_rules(pages.drop("score"), rules)
    scores, threshold = score_urls(with_rules.select("url", "verdict"), order)
    verdict = expr(f"coalesce(verdict, IF(score < {threshold}D, 'block', 'allow'))")
    return lookup_join(with_rules, scores, "url", "left").withColumn("verdict", verdict)
