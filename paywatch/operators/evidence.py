"""Evidence text for the root-cause assistant, prompts and incident reports.

All text is built with Spark string functions inside the plan: lines are
ranked with window functions, gathered per incident with ``collect_list``
(a handful of lines per group) and sorted before joining, so the output does
not depend on partitioning.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paywatch.functions.text import fixed4, null_label, slice_label
from paywatch.functions.time import format_utc, ts_lit
from paywatch.operators import drilldown
from paywatch.operators.dashboard import flagged
from paywatch.operators.scope import bounded_broadcast, facts_in_scope, window_buckets

# Evidence sections in prompt order, with the table each one cites.
SECTIONS = (
    ("anomaly_windows", "gold_anomaly"),
    ("platform_version", "gold_kpi_5m"),
    ("region_slice", "gold_kpi_5m"),
    ("error_codes", "silver_payments"),
    ("provider_slice", "gold_kpi_5m"),
)

# Placeholder texts of the classic single-incident evidence dictionary.
PLACEHOLDERS = (
    ("platform_version", "(see Step 2 query result above)"),
    ("region_slice", "(see Step 2b above)"),
    ("error_codes", "(see Step 3 above)"),
    ("provider_slice", "(see Step 4 above)"),
)

PROMPT_CLOSING = "List up to three root causes; cite table, window and numbers for each."


def _sorted_join(items: F.Column, sep: str) -> F.Column:
    """Join the ``text`` fields of an array of ``(key..., text)`` structs after sorting it."""
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["text"]), sep)


def fetch_evidence(anomalies: DataFrame) -> DataFrame:
    """Five ``section, text`` rows: flagged rows as lines, the other sections fixed placeholders.

    Lines read ``yyyy-MM-dd HH:mm:ss METRIC actual=A baseline=B z=Z`` with four
    decimals, ordered by bucket then metric; no flag gives ``None``. The
    gathered list holds at most one line per bucket and metric.
    """
    line = F.concat(format_utc("bucket_5m", "yyyy-MM-dd HH:mm:ss"), F.lit(" "), F.col("metric"),
                    F.lit(" actual="), fixed4(F.col("actual")), F.lit(" baseline="), fixed4(F.col("baseline")),
                    F.lit(" z="), fixed4(F.col("z_score")))
    items = flagged(anomalies).select(F.struct("bucket_5m", "metric", line.alias("text")).alias("item"))
    windows = items.agg(F.collect_list("item").alias("items")).select(
        F.lit("anomaly_windows").alias("section"),
        F.when(F.size("items") > 0, _sorted_join(F.col("items"), "\n")).otherwise(F.lit("None")).alias("text"))
    spark = anomalies.sparkSession
    fixed = spark.createDataFrame(list(PLACEHOLDERS), "section string, text string")
    return windows.unionByName(fixed)


def _ranked(lines: DataFrame, top_n: int) -> DataFrame:
    order = Window.partitionBy("incident", "section").orderBy("k1", "k2")
    return (lines.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= F.lit(int(top_n)))
            .select("incident", "section", "rank", "source_table", "line"))


def evidence_pack(incidents: DataFrame, rolling: DataFrame, kpi: DataFrame, payments: DataFrame,
                  top_n: int = 5, width: int = 300) -> DataFrame:
    """Per incident, up to ``top_n`` ranked lines in each of five sections, naming their table.

    * anomaly_windows: flagged trailing-score rows, by bucket then metric.
    * platform_version, region_slice, provider_slice: cube slices by rate then label,
      ``LABEL: SUCCESS/ATTEMPTS (RATE)``.
    * error_codes: code counts by count (descending) then label, ``LABEL: CNT``.
    """
    buckets = bounded_broadcast(window_buckets(incidents, "incident", width).select("incident", "bucket_5m"))
    source = dict(SECTIONS)

    anomaly_lines = (flagged(rolling).join(buckets, "bucket_5m").select(
        "incident", F.lit("anomaly_windows").alias("section"), F.lit(source["anomaly_windows"]).alias("source_table"),
        F.unix_micros("bucket_5m").cast("double").alias("k1"), F.col("metric").alias("k2"),
        F.concat(format_utc("bucket_5m", "yyyy-MM-dd HH:mm"), F.lit(" "), F.col("metric"),
                 F.lit(" actual="), fixed4(F.col("actual")), F.lit(" baseline="), fixed4(F.col("baseline")),
                 F.lit(" z="), fixed4(F.col("z_score"))).alias("line")))

    cube = kpi.join(buckets, "bucket_5m")
    slice_parts = []
    for section, dims in (("platform_version", drilldown.PLATFORM_VERSION),
                          ("region_slice", drilldown.REGION_PLATFORM_VERSION),
                          ("provider_slice", drilldown.PROVIDER_PLATFORM_VERSION)):
        rates = drilldown.slice_rates(cube, dims, keys=["incident"])
        label = slice_label(*dims)
        slice_parts.append(rates.select(
            "incident", F.lit(section).alias("section"), F.lit(source[section]).alias("source_table"),
            F.col("pay_success_rate").alias("k1"), label.alias("k2"),
            F.concat(label, F.lit(": "), F.col("success").cast("string"), F.lit("/"),
                     F.col("attempts").cast("string"), F.lit(" ("), fixed4(F.col("pay_success_rate")),
                     F.lit(")")).alias("line")))

    scope = window_buckets(incidents, "incident", width, align="overlap")
    inside = facts_in_scope(payments.select("event_ts", "error_code"), scope, "event_ts", width)
    codes = drilldown.error_code_counts(inside, keys=["incident"])
    code_lines = codes.select(
        "incident", F.lit("error_codes").alias("section"), F.lit(source["error_codes"]).alias("source_table"),
        (-F.col("cnt")).cast("double").alias("k1"), F.col("error_code").alias("k2"),
        F.concat(F.col("error_code"), F.lit(": "), F.col("cnt").cast("string")).alias("line"))

    lines = anomaly_lines
    for part in [*slice_parts, code_lines]:
        lines = lines.unionByName(part)
    return _ranked(lines, top_n)


def rca_prompt(incidents: DataFrame, evidence: DataFrame) -> DataFrame:
    """One root-cause prompt per incident from its five evidence sections.

    ``Incident <start> to <end> UTC.``, then per section ``## name (table)`` and
    its lines in rank order (``none`` when empty), then the closing request.
    """
    sections = F.array(*[F.struct(F.lit(i).alias("ord"), F.lit(s).alias("section"), F.lit(t).alias("source_table"))
                         for i, (s, t) in enumerate(SECTIONS)])
    gathered = (evidence.groupBy("incident", "section")
                .agg(_sorted_join(F.collect_list(F.struct("rank", F.col("line").alias("text"))), "\n").alias("body")))
    skeleton = (incidents.select("incident", "window_start", "window_end", F.explode(sections).alias("s"))
                .select("incident", "window_start", "window_end", "s.ord", "s.section", "s.source_table"))
    blocks = (skeleton.join(gathered, ["incident", "section"], "left")
              .select("incident", "window_start", "window_end",
                      F.struct("ord", F.concat(F.lit("\n\n## "), F.col("section"), F.lit(" ("), F.col("source_table"),
                                               F.lit(")\n"), F.coalesce(F.col("body"), F.lit("none")))
                               .alias("text")).alias("block")))
    per_incident = blocks.groupBy("incident", "window_start", "window_end").agg(F.collect_list("block").alias("blocks"))
    header = F.concat(F.lit("Incident "), format_utc("window_start", "yyyy-MM-dd HH:mm"), F.lit(" to "),
                      format_utc("window_end", "yyyy-MM-dd HH:mm"), F.lit(" UTC."))
    prompt = F.concat(header, _sorted_join(F.col("blocks"), ""), F.lit("\n\n" + PROMPT_CLOSING))
    return per_incident.select("incident", prompt.alias("prompt"))


def incident_report(incidents: DataFrame, share: DataFrame, cards: DataFrame, actions: DataFrame,
                    report_ts) -> DataFrame:
    """One Markdown report per incident: its figures in one table, its ranked causes with their actions in another.

    Every value in the text is computed: nothing is left for the reader to fill
    in. An incident without causes says so. ``report_ts`` is a UTC instant given
    by the caller; the clock is never read.
    """
    minute = "yyyy-MM-dd HH:mm"
    cell = lambda value: F.regexp_replace(F.coalesce(value.cast("string"), F.lit("-")), r"\s*[|\n]\s*", " / ")
    row = lambda *values: F.concat(F.lit("| "), F.concat_ws(" | ", *map(cell, values)), F.lit(" |"))

    matched = cards.join(actions.select("incident", "rank", "mitigation", "follow_up"), ["incident", "rank"], "left")
    cause = row(F.col("rank"), F.concat_ws(" ", F.regexp_replace("family", "_", " "), null_label(F.col("cause"))),
                fixed4(F.col("excess_failures")), F.col("mitigation"), F.col("follow_up"))
    causes = matched.groupBy("incident").agg(F.collect_list(F.struct("rank", cause.alias("text"))).alias("causes"))

    minutes = F.floor((F.unix_micros("window_end") - F.unix_micros("window_start")) / 60_000_000)
    players = F.concat(null_label(F.col("affected")), F.lit(" of "), null_label(F.col("dau")), F.lit(", "),
                       fixed4(F.col("share") * F.lit(100.0)), F.lit("%"))
    figures = (("From (UTC)", format_utc("window_start", minute)), ("To (UTC)", format_utc("window_end", minute)),
               ("Minutes", minutes), ("Flagged buckets", F.col("n_buckets")), ("Estimated loss", fixed4(F.col("impact"))),
               ("Paying players inside", players))
    found = F.concat(F.lit("| Rank | Cause | Excess failures | Do now | Do later |\n| --- | --- | --- | --- | --- |\n"),
                     _sorted_join(F.col("causes"), "\n"))
    report = F.concat_ws(
        "\n",
        F.concat(F.lit("# Payments failing from "), format_utc("window_start", minute)),
        F.lit("\n| Figure | Value |\n| --- | --- |"),
        *(row(F.lit(name), value) for name, value in figures),
        F.lit("\n## Likely causes\n"),
        F.coalesce(found, F.lit("No slice or error code failed more often than on the days before.")),
        F.concat(F.lit("\nAs of "), format_utc(ts_lit(report_ts), minute), F.lit(" UTC")))
    base = incidents.join(share.select("incident", "affected", "dau", "share"), "incident", "left").join(causes, "incident", "left")
    return base.select("incident", report.alias("report"))
