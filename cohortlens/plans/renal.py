"""Renal replacement therapy (RRT) sequence dataset.

The anchor is the first start of renal replacement therapy per admission. Event families (charted
observations, labs, infusion amounts, urine output) are extracted for the cohort, split before / after the
anchor, cut into six-hour bins and turned into dense equal-length panels; static features (demographics,
drug incidence, past-history codes) complete the dataset, which is then flattened and scaled for models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import micros_between, plain_number, trimmed, whole_number
from cohortlens.operators.bins import split_at_anchor, time_bins, time_step_panel
from cohortlens.operators.reshape import dense_long, ordered_vector
from cohortlens.operators.scale import min_max_scale
from cohortlens.session import output_dir
from cohortlens.sources import Tables, read_table, store, write_table
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import table_path
from cohortlens.streaming.extract import run_chart_extract_stream

# Bedside procedure items of renal replacement therapy.
RRT_ITEMS = [710001, 710002, 710003]
# Output items of urine, all collapsed to one item.
URINE_ITEMS = [610001, 610002, 610003, 610004]
URINE_ITEM = "UrineOutput"

DAY_US = 86_400_000_000
BIN_HOURS = 6
PANEL_STEPS = 28  # 7 days of 6-hour steps
FAMILY_FUNCS = {"chart": ["mean", "std", "n"], "lab": ["mean", "std", "n"], "infusion": ["mean", "std", "n"],
                "urine": ["total"]}
DEMOGRAPHIC_FEATURES = ["gender_male", "age_seconds", "eth_1", "eth_2", "eth_3", "eth_4", "eth_other"]


# ---------------------------------------------------------------- cohort and intervals


def rrt_cohort(procedure_events: DataFrame, patients: DataFrame) -> DataFrame:
    """First start / last end of renal replacement per (hadm_id, subject_id) and 28-day death."""
    spans = (
        procedure_events.where(F.col("itemid").isin(RRT_ITEMS) & F.col("starttime").isNotNull()
                               & F.col("endtime").isNotNull())
        .groupBy("hadm_id", "subject_id")
        .agg(F.min("starttime").alias("starttime"), F.max("endtime").alias("endtime"))
    )
    death = micros_between("starttime", "dod")
    return spans.join(patients.select("subject_id", "dod"), "subject_id", "left").select(
        "hadm_id", "subject_id", "starttime", "endtime",
        F.coalesce(death <= 28 * DAY_US, F.lit(False)).alias("outcome_death"),
    )


class AllTherapyTables(Tables):
    """The tables of a data set with renal therapy from both bedside systems in ``procedure_events``."""

    @property
    def procedure_events(self) -> DataFrame:
        first, second = (read_table(self.spark, self.root, name) for name in ("procedure_events", "therapy_events"))
        return first.unionByName(second)


def renal_replacement_cohort(spark: SparkSession, root: str, out_dir: str | None = None,
                             tables: Tables | None = None) -> DataFrame:
    """The RRT anchor table; written (replacing earlier runs) for all later steps and returned."""
    t = tables or Tables(spark, root)
    return write_table(rrt_cohort(t.procedure_events, t.patients), output_dir(spark, root, out_dir) + "/rrt_anchor")


def interval_extent(spark: SparkSession, root: str) -> DataFrame:
    """First start and last end of every bedside procedure item per admission, with incomplete rows counted."""
    p = Tables(spark, root).procedure_events
    both = F.col("starttime").isNotNull() & F.col("endtime").isNotNull()
    return p.groupBy("hadm_id", "itemid").agg(
        F.min("starttime").alias("first_start"), F.max("endtime").alias("last_end"),
        F.count(F.when(both, 1)).alias("n"), F.count(F.when(~both, 1)).alias("n_missing"),
    )


# ---------------------------------------------------------------- demographics


def _cohort_people(cohort: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    return (
        cohort.select("hadm_id", "starttime")
        .join(admissions.select("hadm_id", "subject_id", "ethnicity"), "hadm_id", "inner")
        .join(patients.select("subject_id", "gender", "dob"), "subject_id", "inner")
    )


def common_ethnicities(cohort: DataFrame, admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """The cohort's four most frequent ethnicity texts, ranked: ``(ethnicity, rank)``."""
    rows = _cohort_people(cohort, admissions, patients)
    # A distributed top-k over the per-text counts, then ranked (4 rows).
    top = (
        rows.where(F.col("ethnicity").isNotNull()).groupBy("ethnicity").count()
        .orderBy(F.desc("count"), F.asc("ethnicity")).limit(4)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("ethnicity")))
    return top.select("ethnicity", rank.alias("rank"))


def rrt_demographics(cohort: DataFrame, admissions: DataFrame, patients: DataFrame,
                     groups: DataFrame | None = None) -> DataFrame:
    """Gender flag, age at therapy start in seconds, and ethnicity one-hot over four texts + OTHER.

    The texts are those of ``groups`` (from :func:`common_ethnicities`), by default the cohort's own.
    """
    rows = _cohort_people(cohort, admissions, patients)
    top = groups if groups is not None else common_ethnicities(cohort, admissions, patients)
    rows = rows.join(F.broadcast(top.select("ethnicity", "rank")), "ethnicity", "left")
    flags = [(F.col("rank") == k).cast("int").alias(f"eth_{k}") for k in range(1, 5)]
    flags = [F.coalesce(f, F.lit(0)).alias(f"eth_{k}") for k, f in zip(range(1, 5), flags)]
    return rows.select(
        "hadm_id",
        F.when(F.col("gender") == "M", 1).otherwise(0).cast("int").alias("gender_male"),
        (micros_between("dob", "starttime") / 1e6).alias("age_seconds"),
        *flags,
        F.col("rank").isNull().cast("int").alias("eth_other"),
    )


def renal_replacement_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort admission: gender flag, age in seconds, ethnicity flags of the four top groups + OTHER."""
    t = Tables(spark, root)
    return rrt_demographics(renal_replacement_cohort(spark, root), t.admissions, t.patients)


# ---------------------------------------------------------------- event family extracts


def _lookback(rows: DataFrame, anchors: DataFrame, ts: str, days: float | None) -> DataFrame:
    """Keep rows of cohort admissions; with ``days``, only rows with anchor - ts < days (no upper bound)."""
    if not days:
        return rows.join(anchors.select("hadm_id"), "hadm_id", "left_semi")
    joined = rows.join(anchors.select("hadm_id", F.col("starttime").alias("__anchor")), "hadm_id", "inner")
    return joined.where(micros_between(ts, "__anchor") < int(days * DAY_US)).drop("__anchor")


def _mapped(rows: DataFrame, code_map: DataFrame | None) -> DataFrame:
    if code_map is None:
        return rows.withColumn("item", F.col("itemid").cast("string"))
    return rows.join(F.broadcast(code_map.select("itemid", F.col("item").cast("string"))), "itemid", "inner")


def chart_rows(chart_events: DataFrame, anchors: DataFrame, items: list[int] | None = None,
               code_map: DataFrame | None = None, lookback_days: float | None = None) -> DataFrame:
    rows = chart_events.select("hadm_id", "itemid", "charttime", plain_number("value").alias("value")).where(
        F.col("hadm_id").isNotNull() & F.col("value").isNotNull() & F.col("charttime").isNotNull()
    )
    if items is not None:
        rows = rows.where(F.col("itemid").isin(items))
    rows = _lookback(rows, anchors, "charttime", lookback_days)
    return _mapped(rows, code_map).select("hadm_id", "item", "charttime", "value").distinct()


def chart_extract_lookback(spark: SparkSession, root: str, out_dir: str | None = None, items: list[int] | None = None,
                           code_map: DataFrame | None = None, lookback_days: float | None = None) -> DataFrame:
    """Numeric chart readings of the cohort, optional code consolidation and lookback; written as the extract."""
    anchors = renal_replacement_cohort(spark, root, out_dir)
    rows = chart_rows(Tables(spark, root).chart_events, anchors, items, code_map, lookback_days)
    return write_table(rows, output_dir(spark, root, out_dir) + "/rrt_chart_extract")


def chart_extract_incremental(spark: SparkSession, root: str, out_dir: str | None = None, source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append new chart readings of the cohort to the incremental chart extract and return the whole extract.

    ``source`` is the file or folder the chart event files arrive in (default: the data set's chart table).
    Each call processes the files not yet read by earlier calls, then stops; progress and the set of
    emitted row ids are kept in a checkpoint beside the extract, so reruns and restarts after a failure
    neither lose nor repeat rows.
    """
    base = output_dir(spark, root, out_dir)
    sink = base + "/rrt_chart_extract_stream"
    query = run_chart_extract_stream(
        spark, source or table_path(root, "chart_events"), SCHEMAS["chart_events"], sink,
        base + "/_checkpoints/rrt_chart_extract_stream", max_files_per_trigger,
    )
    query.awaitTermination()
    # The cohort is applied on reading: an admission that joins it later has its earlier readings too.
    cohort = renal_replacement_cohort(spark, root, out_dir).select("hadm_id")
    return spark.read.parquet(sink).join(cohort, "hadm_id", "left_semi").select(
        "row_id", "hadm_id", "item", "charttime", "value")


def lab_rows(lab_events: DataFrame, anchors: DataFrame, lookback_days: float | None = None) -> DataFrame:
    rows = lab_events.select(
        F.col("hadm_id").cast("long").alias("hadm_id"), F.col("itemid").cast("string").alias("item"), "charttime",
        plain_number("value").alias("value"),
    ).where(F.col("hadm_id").isNotNull() & F.col("value").isNotNull() & F.col("charttime").isNotNull())
    return _lookback(rows, anchors, "charttime", lookback_days).distinct()


def lab_extract_lookback(spark: SparkSession, root: str, lookback_days: float | None = None) -> DataFrame:
    """Numeric lab results of the cohort with optional lookback: the lab family of the event table."""
    return lab_rows(Tables(spark, root).lab_events, renal_replacement_cohort(spark, root), lookback_days)


def infusion_rows(input_events: DataFrame, anchors: DataFrame, drug_map: DataFrame | None = None,
                  lookback_days: float | None = None) -> DataFrame:
    rows = input_events.select("hadm_id", "itemid", "starttime", "amount", "patientweight").where(
        F.col("starttime").isNotNull() & F.col("amount").isNotNull() & F.col("patientweight").isNotNull()
    )
    rows = _lookback(rows, anchors, "starttime", lookback_days)
    return _mapped(rows, drug_map).select("hadm_id", "item", "starttime", "amount", "patientweight").distinct()


def infusion_extract(spark: SparkSession, root: str, drug_map: DataFrame | None = None,
                     lookback_days: float | None = None) -> DataFrame:
    """Cohort infusion amounts per item with start time and recorded weight, optional lookback."""
    return infusion_rows(Tables(spark, root).input_events, renal_replacement_cohort(spark, root), drug_map,
                         lookback_days)


def urine_rows(output_events: DataFrame, anchors: DataFrame, lookback_days: float | None = None) -> DataFrame:
    rows = output_events.where(
        F.col("itemid").isin(URINE_ITEMS) & F.col("value").isNotNull() & F.col("charttime").isNotNull()
    ).select("hadm_id", F.lit(URINE_ITEM).alias("item"), "charttime", "value")
    # Items are collapsed before duplicate removal: one void recorded under two urine items counts once.
    return _lookback(rows, anchors, "charttime", lookback_days).distinct()


def urine_output_extract(spark: SparkSession, root: str, lookback_days: float | None = None) -> DataFrame:
    """Cohort urine volumes collapsed to one output item, optional lookback."""
    return urine_rows(Tables(spark, root).output_events, renal_replacement_cohort(spark, root), lookback_days)


# ---------------------------------------------------------------- static features


def ndc_incidence(prescriptions: DataFrame, cohort: DataFrame) -> DataFrame:
    """Distinct (hadm_id, ndc) of valid product codes (whole numbers, 0 = unknown excluded), flag 1."""
    return (
        prescriptions.select("hadm_id", whole_number("ndc").alias("ndc"))
        .where(F.col("ndc").isNotNull() & (F.col("ndc") != 0))
        .join(cohort.select("hadm_id"), "hadm_id", "left_semi")
        .distinct()
        .withColumn("flag", F.lit(1))
    )


def prescription_incidence(spark: SparkSession, root: str) -> DataFrame:
    """Per cohort admission, a flag for each drug product code ever prescribed (long form)."""
    return ndc_incidence(Tables(spark, root).prescriptions, renal_replacement_cohort(spark, root))


def earlier_codes(diagnoses: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per admission, the distinct codes of the same patient's strictly earlier admissions, flag 1.

    A code's first recording time per patient is aggregated first, so each admission is compared with one
    row per code of its patient, not with every earlier diagnosis row.
    """
    adm = admissions.select("hadm_id", "subject_id", "admittime")
    first_seen = (
        diagnoses.select("hadm_id", trimmed("icd9_code").alias("code")).where(F.col("code").isNotNull())
        .join(adm, "hadm_id", "inner")
        .groupBy("subject_id", "code").agg(F.min("admittime").alias("__first"))
    )
    return (
        adm.join(first_seen, "subject_id", "inner").where(F.col("__first") < F.col("admittime"))
        .select("hadm_id", "code", F.lit(1).alias("flag"))
    )


def diagnosis_multi_hot(spark: SparkSession, root: str) -> DataFrame:
    """Per admission, a flag for each diagnosis code recorded in the patient's earlier admissions."""
    t = Tables(spark, root)
    return earlier_codes(t.diagnoses_icd, t.admissions)


def static_features(demo: DataFrame, incidence: DataFrame, history: DataFrame) -> DataFrame:
    """Long dense static features ``(hadm_id, feature, value)`` for every admission of ``demo`` or ``history``.

    Drug flags attach to demographics (left), history flags to both (full outer); every admission gets a
    row for every feature present in some admission, 0 where absent.
    """
    demo_long = demo.select(
        "hadm_id",
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                            for c in DEMOGRAPHIC_FEATURES])).alias("f"),
    ).select("hadm_id", "f.feature", "f.value")
    ndc_long = incidence.join(demo.select("hadm_id"), "hadm_id", "left_semi").select(
        "hadm_id", F.concat(F.lit("ndc_"), F.col("ndc").cast("string")).alias("feature"),
        F.col("flag").cast("double").alias("value"),
    )
    pmh_long = history.select(
        "hadm_id", F.concat(F.lit("pmh_"), F.col("code")).alias("feature"), F.col("flag").cast("double").alias("value")
    )
    present = demo_long.unionByName(ndc_long).unionByName(pmh_long)
    entities = demo.select("hadm_id").unionByName(history.select("hadm_id")).distinct()
    return dense_long(present, entities, "hadm_id", "feature", "value", always=DEMOGRAPHIC_FEATURES)


def constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Static features per cohort admission (long form): demographics, drug and past-history flags."""
    t = Tables(spark, root)
    cohort = renal_replacement_cohort(spark, root)
    demo = rrt_demographics(cohort, t.admissions, t.patients)
    history = earlier_codes(t.diagnoses_icd, t.admissions).join(cohort.select("hadm_id"), "hadm_id", "left_semi")
    return static_features(demo, ndc_incidence(t.prescriptions, cohort), history)


# ---------------------------------------------------------------- splitting, bins and panels


def before_after_split(spark: SparkSession, root: str) -> DataFrame:
    """Cohort chart readings labelled before / after the therapy start, with the offset in seconds."""
    anchors = renal_replacement_cohort(spark, root)
    rows = chart_rows(Tables(spark, root).chart_events, anchors)
    split = split_at_anchor(rows, anchors, "charttime", "starttime")
    return split.select(
        "hadm_id", "item", "charttime", "value", "side",
        F.expr("offset_us div 1000000").alias("offset_seconds"),
    )


def _chart_bins(spark: SparkSession, root: str) -> DataFrame:
    anchors = renal_replacement_cohort(spark, root)
    rows = chart_rows(Tables(spark, root).chart_events, anchors)
    return time_bins(split_at_anchor(rows, anchors, "charttime", "starttime"), ["hadm_id", "item", "side"],
                     width_hours=BIN_HOURS)


def before_after_time_bins(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled six-hour bins of the cohort's chart readings per admission, item and side."""
    return _chart_bins(spark, root)


def time_step_panel_chart(spark: SparkSession, root: str, func: str = "mean") -> DataFrame:
    """Dense panel of the chart bins for one function (default mean), long form."""
    panel = time_step_panel(_chart_bins(spark, root), [func])
    return panel.select("hadm_id", "side", "step", "item", F.col(func).alias("value"))


def family_events(t: Tables, anchors: DataFrame) -> DataFrame:
    """All event families as one long table ``(family, hadm_id, item, ts, value)``."""
    chart = chart_rows(t.chart_events, anchors).select(F.lit("chart").alias("family"), "hadm_id", "item",
                                                       F.col("charttime").alias("ts"), "value")
    lab = lab_rows(t.lab_events, anchors).select(F.lit("lab").alias("family"), "hadm_id", "item",
                                                 F.col("charttime").alias("ts"), "value")
    inf = infusion_rows(t.input_events, anchors).select(F.lit("infusion").alias("family"), "hadm_id", "item",
                                                        F.col("starttime").alias("ts"), F.col("amount").alias("value"))
    inf = inf.distinct()  # without the weight, infusions that differed in nothing else are the same
    urine = urine_rows(t.output_events, anchors).select(F.lit("urine").alias("family"), "hadm_id", "item",
                                                        F.col("charttime").alias("ts"), "value")
    return chart.unionByName(lab).unionByName(inf).unionByName(urine)


def panel_features(events: DataFrame, anchors: DataFrame, steps: int = PANEL_STEPS,
                   width_hours: float = BIN_HOURS) -> DataFrame:
    """Joined family panels in long form ``(hadm_id, side, step, feature, value)``.

    Each family is binned and made dense separately; per side an admission keeps its first ``steps`` steps
    and only steps present in every family (so an admission missing from one family on a side drops out).
    Series are cut to ``steps`` bins before gaps are filled, so a very long stay does not lengthen the others.
    """
    split = split_at_anchor(events, anchors, "ts", "starttime")
    keys = ["hadm_id", "family", "item", "side"]
    bins = store(time_bins(split, keys, width_hours=width_hours, max_bins=steps), "panel-bins")
    panel = time_step_panel(bins, ["mean", "std", "n", "total"], panel_keys=["family", "side"])
    first_step = F.when(F.col("side") == "before", F.lit(1)).otherwise(F.lit(0))
    # Steps of a side that every family has (one row per side), and the admissions that every family has.
    lengths = bins.groupBy("side", "family").agg(F.max(F.col("step") - first_step + 1).alias("__t"))
    lengths = lengths.groupBy("side").agg(F.min("__t").alias("__keep"))
    whole = bins.groupBy("hadm_id", "side").agg(F.countDistinct("family").alias("__nf")).where(
        F.col("__nf") == len(FAMILY_FUNCS)).select("hadm_id", "side")
    kept = panel.join(whole, ["hadm_id", "side"], "left_semi").join(F.broadcast(lengths), "side").where(
        F.col("step") - first_step < F.col("__keep"))
    cells = None
    for fam, funcs in FAMILY_FUNCS.items():
        arr = F.array(*[F.struct(F.lit(f).alias("func"), F.col(f).alias("value")) for f in funcs])
        cells = F.when(F.col("family") == fam, arr) if cells is None else cells.when(F.col("family") == fam, arr)
    melted = kept.select("hadm_id", "side", "step", "item", F.explode(cells).alias("c"))
    return melted.select("hadm_id", "side", "step", F.concat_ws("_", "item", "c.func").alias("feature"),
                         F.col("c.value").alias("value"))


def consolidated_panel(spark: SparkSession, root: str, out_dir: str | None = None,
                       tables: Tables | None = None, steps: int = PANEL_STEPS, width_hours: float = BIN_HOURS,
                       ethnicities: DataFrame | None = None) -> DataFrame:
    """Final sequence dataset: joined family panels (first ``steps`` steps per side) plus static features.

    Static features appear with side 'const' and step 0. Written as a table, replacing earlier runs.
    """
    t = tables or Tables(spark, root)
    anchors = renal_replacement_cohort(spark, root, out_dir, tables)
    panel = panel_features(family_events(t, anchors), anchors, steps, width_hours)
    demo = rrt_demographics(anchors, t.admissions, t.patients, ethnicities)
    history = earlier_codes(t.diagnoses_icd, t.admissions).join(anchors.select("hadm_id"), "hadm_id", "left_semi")
    consts = static_features(demo, ndc_incidence(t.prescriptions, anchors), history).select(
        "hadm_id", F.lit("const").alias("side"), F.lit(0).alias("step"), "feature", "value"
    )
    return write_table(panel.unionByName(consts), output_dir(spark, root, out_dir) + "/rrt_consolidated_panel")


# ---------------------------------------------------------------- model inputs


def flat_cells(panel: DataFrame, head: int = PANEL_STEPS) -> DataFrame:
    """One row per admission in long form ``(hadm_id, j, value)``, written.

    The after side's first ``head`` steps are renumbered 1..n; column j runs step-major, then feature name;
    static features (by name) follow all step columns. A missing cell is 0.
    """
    after = panel.where(F.col("side") == "after")
    # Ranked in place: a join with the steps may broadcast the whole panel, whose files are far smaller than its rows.
    rank = Window.partitionBy("hadm_id").orderBy("step")
    timed = after.withColumn("__k", F.dense_rank().over(rank)).where(F.col("__k") <= head)
    n_steps = after.groupBy("hadm_id").agg(F.countDistinct("step").alias("__n")).agg(
        F.least(F.max("__n"), F.lit(head)).cast("int")).scalar()
    time_features = after.select("feature").distinct()
    n_feat = time_features.agg(F.count("*")).scalar()
    const = panel.where(F.col("side") == "const")
    # Feature positions: small tables (one row per feature), ranked in one task each.
    t_pos = time_features.withColumn("__f", F.row_number().over(Window.orderBy("feature")) - 1)
    c_pos = const.select("feature").distinct().withColumn("__f", F.row_number().over(Window.orderBy("feature")) - 1)
    cells = timed.join(F.broadcast(t_pos), "feature").select(
        "hadm_id", ((F.col("__k") - 1) * n_feat + F.col("__f")).cast("int").alias("j"), "value"
    ).unionByName(
        const.join(after.select("hadm_id").distinct(), "hadm_id", "left_semi").join(F.broadcast(c_pos), "feature")
        .select("hadm_id", (n_steps * n_feat + F.col("__f")).cast("int").alias("j"), "value")
    )
    positions = t_pos.select("__f").withColumn("__k", F.explode(F.sequence(F.lit(1), n_steps))).select(
        ((F.col("__k") - 1) * n_feat + F.col("__f")).cast("int").alias("j")
    ).unionByName(c_pos.select((n_steps * n_feat + F.col("__f")).cast("int").alias("j")))
    entities = after.select("hadm_id").distinct()
    return store(dense_long(cells, entities, "hadm_id", "j", "value", keys_df=positions), "flat-cells")


def flatten_panel(panel: DataFrame, outcomes: DataFrame, head: int = PANEL_STEPS) -> DataFrame:
    """The rows of :func:`flat_cells` with outcomes, ``(hadm_id, j, value, outcome_death)``.

    Each column is min-max scaled over all admissions (constant column -> 0).
    """
    scaled = min_max_scale(flat_cells(panel, head), "value", by=["j"], out="scaled")
    return scaled.join(outcomes.select("hadm_id", "outcome_death"), "hadm_id", "left").select(
        "hadm_id", "j", F.col("scaled").alias("value"), "outcome_death"
    )


def flattened_training_matrix(spark: SparkSession, root: str, head: int = PANEL_STEPS,
                              tables: Tables | None = None) -> DataFrame:
    """One scaled row per admission from the after-side panel and static features, outcome attached."""
    panel = consolidated_panel(spark, root, tables=tables)
    return flatten_panel(panel, renal_replacement_cohort(spark, root, tables=tables), head)


def step_pairs(panel: DataFrame) -> DataFrame:
    """Next-step training pairs ``(hadm_id, step, x, y)`` from the after side's time-varying features."""
    after = panel.where(F.col("side") == "after")
    scaled = min_max_scale(after, "value", by=["feature"], out="scaled")
    vec = ordered_vector(scaled, ["hadm_id", "step"], "feature", "scaled", "x")
    w = Window.partitionBy("hadm_id").orderBy("step")
    return vec.withColumn("y", F.lead("x").over(w)).where(F.col("y").isNotNull()).select("hadm_id", "step", "x", "y")


def next_step_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of each step's scaled feature vector with the following step's, per admission."""
    return step_pairs(consolidated_panel(spark, root))


def training_roles(cohort: DataFrame, hadm_ids: list[int] | None = None, seed: int = 7,
                   head: int | None = None) -> DataFrame:
    """Mark admissions 'train' / 'holdout' (one random positive and one negative), or 'both' for a list."""
    rows = cohort.select("hadm_id", "outcome_death")
    if hadm_ids is not None:
        listed = rows.where(F.col("hadm_id").isin(list(hadm_ids)))
        return listed.select("hadm_id", F.lit("both").alias("role"), "outcome_death")
    draw = F.xxhash64(F.col("hadm_id"), F.lit(seed))
    picks = rows.groupBy("outcome_death").agg(F.min(F.struct(draw.alias("h"), F.col("hadm_id"))).alias("p")).select(
        F.col("p.hadm_id").alias("hadm_id"), F.lit(True).alias("__held")
    )
    marked = rows.join(F.broadcast(picks), "hadm_id", "left").select(
        "hadm_id", F.when(F.col("__held"), "holdout").otherwise("train").alias("role"), "outcome_death"
    )
    if head is None:
        return marked
    train = marked.where(F.col("role") == "train").orderBy("hadm_id").limit(head)
    return marked.where(F.col("role") == "holdout").unionByName(train)


def select_training_set(spark: SparkSession, root: str, hadm_ids: list[int] | None = None, seed: int = 7,
                        head: int | None = None) -> DataFrame:
    """Training / held-out roles of the cohort admissions for the forecasting job."""
    return training_roles(renal_replacement_cohort(spark, root), hadm_ids, seed, head)
