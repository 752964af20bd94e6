"""Synthesis of labelled message tables of any size.

Every row is a pure function of its message id: each random choice is a
keyed draw ``u(salt)`` (see ``triage.functions.keyed``) with its own salt, so
the table is the same on any cluster and at any partition count, and rows can
be generated in parallel from ``spark.range(n)`` without a shuffle.

The specification comes from three reference tables (sender roster, class
mix and wording templates). They hold tens of rows; they are collected once
after a size check and compiled into literal column expressions, so
generation is a single projection.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triage.functions.keyed import keyed_uniform, pick_by_uniform
from triage.schemas import MESSAGE_TYPES, PRIORITIES
from triage.sources.tables import collect_small

# Text used when a priority has no first-language template at all.
FALLBACK_TEXT = "Nothing particular to report from this position."
GRID_PLACEHOLDER = "{grid}"


@dataclass(frozen=True)
class SynthesisSpec:
    """What to draw: senders, class mix and templates."""
    senders: list[str]
    second_language_of: dict[str, str | None]
    priority_weights: dict[str, float]
    type_weights: dict[str, dict[str, float]]
    templates: dict[tuple[str, str], list[tuple[int, str]]]
    second_templates: dict[str, list[tuple[int, str]]]
    priorities: tuple[str, ...] = PRIORITIES
    types: tuple[str, ...] = MESSAGE_TYPES
    first_language: str = "en"
    second_language: str = "ar"


def load_spec(units: DataFrame, class_mix: DataFrame, templates: DataFrame,
              first_language: str = "en", second_language: str = "ar") -> SynthesisSpec:
    """Compile the reference tables into a specification (size-checked)."""
    roster = sorted((r["unit_id"], r["second_language"])
                    for r in collect_small(units.where(F.col("task_group").isNotNull()), "units"))
    pweights: dict[str, float] = {}
    tweights: dict[str, dict[str, float]] = {}
    for r in collect_small(class_mix, "class_mix"):
        pweights[r["priority"]] = r["priority_weight"]
        tweights.setdefault(r["priority"], {})[r["message_type"]] = r["type_weight"]
    first: dict[tuple[str, str], list[tuple[int, str]]] = {}
    second: dict[str, list[tuple[int, str]]] = {}
    for r in collect_small(templates, "templates"):
        entry = (r["template_id"], r["template_text"])
        if r["lang"] == first_language and r["message_type"] is not None:
            first.setdefault((r["priority"], r["message_type"]), []).append(entry)
        elif r["lang"] == second_language:
            second.setdefault(r["priority"], []).append(entry)
    for v in list(first.values()) + list(second.values()):
        v.sort()
    return SynthesisSpec(
        senders=[u for u, _ in roster], second_language_of=dict(roster),
        priority_weights=pweights, type_weights=tweights, templates=first, second_templates=second,
        first_language=first_language, second_language=second_language)


def _u(salt: str, seed: int) -> Column:
    return keyed_uniform("message_id", salt, seed)


def _pick_index(u: Column, count: Column) -> Column:
    """1-based element index floor(u * count) + 1."""
    return (F.floor(u * count) + F.lit(1)).cast("int")


def draw_sender_and_priority(ids: DataFrame, spec: SynthesisSpec, seed: int = 42) -> DataFrame:
    """Add a uniformly drawn sender and a priority drawn by weight."""
    senders = F.array(*[F.lit(s) for s in spec.senders])
    unit = F.element_at(senders, _pick_index(_u("unit", seed), F.lit(len(spec.senders))))
    weights = [spec.priority_weights.get(p, 0.0) for p in spec.priorities]
    return ids.withColumn("unit_id", unit).withColumn("priority", pick_by_uniform(_u("priority", seed),
                                                                                   spec.priorities, weights))


def draw_message_type(df: DataFrame, spec: SynthesisSpec, seed: int = 42) -> DataFrame:
    """Add a message type drawn from the distribution of the row's priority."""
    u = _u("type", seed)
    expr = None
    for p in spec.priorities:
        weights = [spec.type_weights.get(p, {}).get(t, 0.0) for t in spec.types]
        choice = pick_by_uniform(u, spec.types, weights)
        cond = F.col("priority") == F.lit(p)
        expr = F.when(cond, choice) if expr is None else expr.when(cond, choice)
    return df.withColumn("message_type", expr)


def _template_array(entries: list[tuple[int, str]]) -> Column:
    return F.array(*[F.struct(F.lit(i).cast("long").alias("template_id"), F.lit(t).alias("text"))
                     for i, t in entries])


def grid_reference(seed: int = 42) -> Column:
    """Two integers in 1000..9999 joined by a space."""
    a = F.lit(1000) + F.floor(_u("grid1", seed) * 9000).cast("int")
    b = F.lit(1000) + F.floor(_u("grid2", seed) * 9000).cast("int")
    return F.concat(a.cast("string"), F.lit(" "), b.cast("string"))


def render_templates(df: DataFrame, spec: SynthesisSpec, seed: int = 42) -> DataFrame:
    """Add ``template_id`` and ``message_text`` from the (priority, type) templates.

    A pair without templates falls back to a uniformly chosen type of the
    same priority that has some (types in name order); a priority without
    any keeps the fallback text. ``{grid}`` becomes a grid reference.
    """
    pairs = sorted(spec.templates)
    by_pair = F.create_map(*[x for key in pairs for x in (F.lit(f"{key[0]}|{key[1]}"), _template_array(spec.templates[key]))])
    types_by_priority: dict[str, list[str]] = {}
    for p, t in pairs:
        types_by_priority.setdefault(p, []).append(t)
    type_lists = F.create_map(*[x for p in sorted(types_by_priority)
                                for x in (F.lit(p), F.array(*[F.lit(t) for t in sorted(types_by_priority[p])]))])
    own_key = F.concat(F.col("priority"), F.lit("|"), F.col("message_type"))
    options = F.element_at(type_lists, F.col("priority"))
    fallback_type = F.element_at(options, _pick_index(_u("pair", seed), F.size(options)))
    pair_type = F.when(F.element_at(by_pair, own_key).isNotNull(), F.col("message_type")).otherwise(fallback_type)
    candidates = F.element_at(by_pair, F.concat(F.col("priority"), F.lit("|"), pair_type))
    chosen = F.element_at(candidates, _pick_index(_u("template", seed), F.size(candidates)))
    text = F.coalesce(F.replace(chosen.getField("text"), F.lit(GRID_PLACEHOLDER), grid_reference(seed)),
                      F.lit(FALLBACK_TEXT))
    return (df.withColumn("_uses_fallback", F.element_at(by_pair, own_key).isNull())
              .withColumn("template_id", chosen.getField("template_id"))
              .withColumn("message_text", text))


def mix_second_language(df: DataFrame, spec: SynthesisSpec, rate: float = 0.15, seed: int = 42) -> DataFrame:
    """Switch a share of second-language senders' rows to a second-language template.

    A row switches when its sender's second language is the configured one,
    ``u('lang') < rate`` and its priority has second-language templates; the
    template is chosen by priority alone. Adds ``is_second_language``.
    """
    if not spec.second_templates:
        return df.withColumn("is_second_language", F.lit(False))
    speakers = [u for u, lang in spec.second_language_of.items() if lang == spec.second_language]
    by_priority = F.create_map(*[x for p in sorted(spec.second_templates)
                                 for x in (F.lit(p), _template_array(spec.second_templates[p]))])
    options = F.element_at(by_priority, F.col("priority"))
    speaks = F.col("unit_id").isin(*speakers) if speakers else F.lit(False)
    switched = speaks & (_u("lang", seed) < F.lit(rate)) & F.coalesce(F.size(options) > 0, F.lit(False))
    chosen = F.element_at(options, _pick_index(_u("template", seed), F.size(options)))
    return (df.withColumn("is_second_language", switched)
              .withColumn("template_id", F.when(switched, chosen.getField("template_id")).otherwise(F.col("template_id")))
              .withColumn("message_text", F.when(switched, chosen.getField("text")).otherwise(F.col("message_text"))))


@dataclass(frozen=True)
class TimeAndPlace:
    """Send-time window (inclusive, whole seconds) and position box."""
    start: datetime = datetime(2024, 2, 27, tzinfo=timezone.utc)
    end: datetime = datetime(2024, 2, 29, tzinfo=timezone.utc)
    lat: tuple[float, float] = (52.85, 53.04)
    lng: tuple[float, float] = (-1.30, -1.10)


def assign_time_and_position(df: DataFrame, where: TimeAndPlace = TimeAndPlace(), seed: int = 42) -> DataFrame:
    """Add an ISO send time uniform over whole seconds and a position uniform in the box."""
    start = int(where.start.timestamp())
    span = int(where.end.timestamp()) - start
    seconds = F.lit(start) + F.floor(_u("time", seed) * F.lit(span + 1)).cast("long")
    ts = F.date_format(F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lat = F.round(F.lit(where.lat[0]) + _u("lat", seed) * F.lit(where.lat[1] - where.lat[0]), 6)
    lng = F.round(F.lit(where.lng[0]) + _u("lng", seed) * F.lit(where.lng[1] - where.lng[0]), 6)
    return df.withColumn("timestamp", ts).withColumn("gps_lat", lat).withColumn("gps_lng", lng)


ROWS_PER_SLICE = 2_000_000


def message_ids(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Message ids 0..n-1 in ``partitions`` slices.

    By default there are enough slices to keep every core busy and no slice
    above ``ROWS_PER_SLICE`` rows, so the work spreads as ``n`` grows.
    """
    slices = partitions or max(spark.sparkContext.defaultParallelism, -(-n // ROWS_PER_SLICE))
    return spark.range(0, n, numPartitions=slices).withColumnRenamed("id", "message_id")


def synthesize_messages(spark: SparkSession, n: int, spec: SynthesisSpec, seed: int = 42,
                        rate: float = 0.15, where: TimeAndPlace = TimeAndPlace(),
                        partitions: int | None = None) -> DataFrame:
    """A labelled table of ``n`` independent messages, with helper columns.

    Helper columns (``_uses_fallback``) start with an underscore and are
    dropped before export.
    """
    df = message_ids(spark, n, partitions)
    df = draw_sender_and_priority(df, spec, seed)
    df = draw_message_type(df, spec, seed)
    df = render_templates(df, spec, seed)
    df = mix_second_language(df, spec, rate, seed)
    df = assign_time_and_position(df, where, seed)
    return df.select("message_id", "timestamp", "unit_id", "gps_lat", "gps_lng", "message_text",
                     "priority", "message_type", "template_id", "is_second_language", "_uses_fallback")
