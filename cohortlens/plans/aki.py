"""Acute kidney injury (AKI) cohort of cirrhosis admissions.

The job finds admissions with a cirrhosis diagnosis, tests three kidney-injury criteria on their creatinine
and urine output, takes the earliest hit as the onset (the anchor time), and builds the anchor table with
its outcomes: death interval, 28-day death, dialysis, stage and persistence.

All per-admission logic runs in windows and aggregates partitioned by ``hadm_id`` or a finer key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions import code_int, micros_between, plain_number, seconds_between
from cohortlens.operators.asof import forward_partner
from cohortlens.operators.cumulative import running_totals_by_entity
from cohortlens.operators.scale import yeo_johnson_standardize
from cohortlens.session import output_dir
from cohortlens.sources import Tables, build_or_reuse, store, write_table

# Diagnosis codes (ICD-9, no dot) of cirrhosis.
CIRRHOSIS_CODES = [5712, 5715, 5716]
# Procedure codes (ICD-9) of dialysis.
DIALYSIS_CODES = [3995, 5498]
# Lab item of serum creatinine; chart item of body weight; output items of urine.
CREATININE_ITEM = 410012
WEIGHT_ITEM = 310014
URINE_ITEMS = [610001, 610002, 610003, 610004]

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


# ---------------------------------------------------------------- cohort


def cirrhosis_from_diagnoses(diagnoses: DataFrame) -> DataFrame:
    """Distinct (hadm_id, subject_id) with a cirrhosis code (codes read as integers)."""
    return (
        diagnoses.where(code_int("icd9_code").isin(CIRRHOSIS_CODES))
        .select("hadm_id", "subject_id")
        .distinct()
    )


def cirrhosis_admissions(spark: SparkSession, root: str) -> DataFrame:
    """Admissions carrying a cirrhosis diagnosis: the population of the kidney-injury study."""
    return cirrhosis_from_diagnoses(Tables(spark, root).diagnoses_icd)


def creatinine_readings(lab_events: DataFrame, admissions: DataFrame | None = None) -> DataFrame:
    """Numeric creatinine readings ``(hadm_id, charttime, value)`` as entered, repeats included.

    The float admission id is read as an integer; value text must be a plain decimal.
    """
    rows = lab_events.where(F.col("itemid") == CREATININE_ITEM).select(
        F.col("hadm_id").cast("long").alias("hadm_id"),
        "charttime",
        plain_number("value").alias("value"),
    ).where(F.col("hadm_id").isNotNull() & F.col("value").isNotNull() & F.col("charttime").isNotNull())
    if admissions is not None:
        rows = rows.join(admissions.select("hadm_id"), "hadm_id", "left_semi")
    return rows


def creatinine_series(lab_events: DataFrame, admissions: DataFrame | None = None) -> DataFrame:
    """The readings of :func:`creatinine_readings`, one row per distinct triple."""
    return creatinine_readings(lab_events, admissions).distinct()


def creatinine_forward_pairs(spark: SparkSession, root: str, hours: float = 48) -> DataFrame:
    """For every creatinine reading, the first reading of the same admission at least ``hours`` later."""
    series = creatinine_series(Tables(spark, root).lab_events)
    pairs = forward_partner(series, "hadm_id", "charttime", ["value"], hours)
    return pairs.select("hadm_id", "charttime", "value", "partner_charttime", "partner_value").withColumnRenamed(
        "partner_charttime", "partner_time"
    )


# ---------------------------------------------------------------- creatinine criteria


def spaced_change(series: DataFrame, hours: float, rule: str) -> DataFrame:
    """Kidney-injury criterion from a value series compared with the first value ``hours`` or more later.

    ``rule='difference'``: a base passes when partner - base >= 0.3; stage 1, or 3 when the admission's
    maximum exceeds 4. ``rule='ratio'``: passes when partner / base >= 1.5 (a zero base never passes);
    stage 3 for r >= 3, 2 for 2 <= r <= 2.9, else 1, then 3 when the maximum exceeds 4. Each base is only
    compared with its own partner; the earliest passing base (time, then value) wins and the criterion time
    is its partner's time. Without a hit: stage -1, time null.
    """
    pairs = forward_partner(series, "hadm_id", "charttime", ["value"], hours)
    base, partner = F.col("value"), F.col("partner_value")
    if rule == "difference":
        ratio = F.lit(None).cast("double")
        passes = (partner - base) >= 0.3
        base_stage = F.lit(1)
    elif rule == "ratio":
        ratio = F.try_divide(partner, base)
        passes = (base != 0) & (ratio >= 1.5)
        base_stage = F.when(ratio >= 3, 3).when((ratio >= 2) & (ratio <= 2.9), 2).otherwise(1)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    win = F.min(F.when(passes, F.struct(
        F.col("charttime").alias("bt"), base.alias("bv"), F.col("partner_charttime").alias("pt"),
        base_stage.alias("stage"),
    )))
    agg = pairs.groupBy("hadm_id").agg(F.max("value").alias("max_value"), win.alias("win"))
    hit = F.col("win").isNotNull()
    stage = F.when(~hit, F.lit(-1)).when(F.col("max_value") > 4, F.lit(3)).otherwise(F.col("win.stage"))
    return agg.select(
        "hadm_id", hit.alias("hit"), F.col("win.pt").alias("criterion_time"), stage.cast("int").alias("stage")
    )


def creatinine_difference_criterion(spark: SparkSession, root: str) -> DataFrame:
    """Creatinine rise of at least 0.3 to the first reading 48 hours or more later, per cirrhosis admission."""
    t = Tables(spark, root)
    series = creatinine_series(t.lab_events, cirrhosis_from_diagnoses(t.diagnoses_icd))
    return spaced_change(series, 48, "difference")


def creatinine_ratio_criterion(spark: SparkSession, root: str) -> DataFrame:
    """Creatinine at 1.5 times a base value at the first reading seven days or more later."""
    t = Tables(spark, root)
    series = creatinine_series(t.lab_events, cirrhosis_from_diagnoses(t.diagnoses_icd))
    return spaced_change(series, 168, "ratio")


# ---------------------------------------------------------------- weight and urine output


def weight_readings(chart_events: DataFrame) -> DataFrame:
    """Mean recorded body weight per admission ``(hadm_id, weight, n)``; re-delivered rows count once."""
    readings = (
        chart_events.where((F.col("itemid") == WEIGHT_ITEM) & F.col("hadm_id").isNotNull())
        .select("row_id", "hadm_id", plain_number("value").alias("w"))
        .where(F.col("w").isNotNull())
        .dropDuplicates(["row_id"])
    )
    return readings.groupBy("hadm_id").agg(F.avg("w").alias("weight"), F.count("w").alias("n"))


def weight_extract(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Average body weight per admission, written once and reused when already present."""
    path = output_dir(spark, root, out_dir) + "/weights"
    return build_or_reuse(spark, path, lambda: weight_readings(Tables(spark, root).chart_events))


def urine_rows(output_events: DataFrame, admissions: DataFrame) -> DataFrame:
    """Urine volumes of the given admissions with a value and a unit; every row counts (no dedupe)."""
    return (
        output_events.where(F.col("itemid").isin(URINE_ITEMS) & F.col("value").isNotNull()
                            & F.col("valueuom").isNotNull())
        .join(admissions.select("hadm_id"), "hadm_id", "left_semi")
        .select("row_id", "hadm_id", "charttime", "value")
    )


def spaced_rate(urine: DataFrame, weights: DataFrame, hours: float = 6) -> DataFrame:
    """Urine-output criterion: volume per kg per hour over the first span of ``hours`` or more.

    ``cum`` is the running volume in (time, value) order and ``seq`` the position in that order; ties
    between rows at one time go to the earlier position. For base i and its partner j (first row at least
    ``hours`` later), rate = (cum_j - cum_i) / weight / hours(i, j); a base passes iff 0 < rate < 0.5. The
    earliest passing base wins. Stage: 3 if hours <= 24 and rate <= 0.3, else 2 if hours <= 12, else 1.
    Admissions without a weight are absent.
    """
    with_w = urine.join(weights.select("hadm_id", "weight"), "hadm_id", "inner")
    cum = running_totals_by_entity(with_w, "hadm_id", "charttime", ["charttime", "value", "row_id"], ["value"],
                                   prefix="cum_", count_as="seq").withColumnRenamed("cum_value", "cum")
    pairs = forward_partner(cum, "hadm_id", "charttime", ["value", "seq", "cum"], hours)
    span_h = micros_between("charttime", "partner_charttime") / float(HOUR_US)
    rate = F.try_divide(F.try_divide(F.col("partner_cum") - F.col("cum"), F.col("weight")), span_h)
    pairs = pairs.withColumn("span_h", span_h).withColumn("rate", rate)
    passes = (F.col("rate") > 0) & (F.col("rate") < 0.5)
    stage = F.when((F.col("span_h") <= 24) & (F.col("rate") <= 0.3), 3).when(F.col("span_h") <= 12, 2).otherwise(1)
    win = F.min(F.when(passes, F.struct(
        F.col("charttime").alias("bt"), F.col("value").alias("bv"), F.col("seq").alias("bs"),
        F.col("partner_charttime").alias("pt"), stage.alias("stage"),
    )))
    agg = pairs.groupBy("hadm_id").agg(win.alias("win"))
    hit = F.col("win").isNotNull()
    return agg.select(
        "hadm_id", hit.alias("hit"), F.col("win.pt").alias("criterion_time"),
        F.coalesce(F.col("win.stage"), F.lit(-1)).cast("int").alias("stage"),
    )


def urine_rate_criterion(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Urine output below 0.5 ml/kg/h over the first span of six hours or more, per cirrhosis admission."""
    t = Tables(spark, root)
    cohort = cirrhosis_from_diagnoses(t.diagnoses_icd)
    return spaced_rate(urine_rows(t.output_events, cohort), weight_extract(spark, root, out_dir), 6)


# ---------------------------------------------------------------- onset and outcomes

CRITERIA_ORDER = ["difference", "ratio", "rate"]


def first_criterion(criteria: dict[str, DataFrame], admissions: DataFrame) -> DataFrame:
    """Earliest hit per admission over several criteria; equal times go to the earlier criterion listed."""
    hits = None
    for rank, (name, df) in enumerate(criteria.items()):
        part = df.where(F.col("hit")).select(
            "hadm_id", "criterion_time", F.lit(rank).alias("rank"), F.lit(name).alias("criterion"), "stage"
        )
        hits = part if hits is None else hits.unionByName(part)
    best = hits.groupBy("hadm_id").agg(
        F.min(F.struct("criterion_time", "rank", "criterion", "stage")).alias("b")
    )
    return best.join(admissions.select("hadm_id", "subject_id"), "hadm_id", "inner").select(
        "hadm_id", "subject_id", F.col("b.criterion_time").alias("onset_time"),
        F.col("b.criterion").alias("criterion"), F.col("b.stage").alias("stage"),
    )


def _onset(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    cohort = cirrhosis_from_diagnoses(t.diagnoses_icd)
    series = creatinine_series(t.lab_events, cohort)
    urine = urine_rows(t.output_events, cohort)
    return first_criterion(
        {
            "difference": spaced_change(series, 48, "difference"),
            "ratio": spaced_change(series, 168, "ratio"),
            "rate": spaced_rate(urine, weight_extract(spark, root, out_dir), 6),
        },
        cohort,
    )


def aki_onset(spark: SparkSession, root: str) -> DataFrame:
    """Earliest kidney-injury hit per cirrhosis admission, the criterion that gave it, and its stage."""
    return _onset(spark, root)


def survivors(onset: DataFrame, patients: DataFrame) -> DataFrame:
    """Onset rows of patients who did not die within two days of it, with ``dod`` and ``__death_us`` (onset to death)."""
    return (
        onset.join(patients.select("subject_id", "dod"), "subject_id", "left")
        .withColumn("__death_us", micros_between("onset_time", "dod"))
        .where(F.col("__death_us").isNull() | (F.col("__death_us") > 2 * DAY_US))
    )


def outcome_table(onset: DataFrame, patients: DataFrame, procedures: DataFrame) -> DataFrame:
    """Anchor table: death interval, 28-day death, dialysis and stage; deaths within 2 days removed;
    then the admission with the latest anchor per patient (ties: larger hadm_id)."""
    dialysis = (
        procedures.where(code_int("icd9_code").isin(DIALYSIS_CODES)).select("hadm_id").distinct()
        .withColumn("__dialysis", F.lit(True))
    )
    rows = survivors(onset, patients).withColumnRenamed("onset_time", "restriction_time").join(dialysis, "hadm_id", "left")
    rows = rows.select(
        "subject_id", "hadm_id", "restriction_time",
        seconds_between("restriction_time", "dod").alias("death_interval"),
        F.coalesce(F.col("__death_us") <= 28 * DAY_US, F.lit(False)).alias("outcome_death"),
        F.coalesce(F.col("__dialysis"), F.lit(False)).alias("outcome_dialysis"),
        F.col("stage").cast("int").alias("outcome_stage"),
    )
    latest = rows.groupBy("subject_id").agg(
        F.max(F.struct("restriction_time", "hadm_id", "death_interval", "outcome_death", "outcome_dialysis",
                       "outcome_stage")).alias("r")
    )
    return latest.select(
        "subject_id", "r.hadm_id", "r.restriction_time", "r.death_interval", "r.outcome_death",
        "r.outcome_dialysis", "r.outcome_stage",
    )


def aki_outcome_table(spark: SparkSession, root: str) -> DataFrame:
    """Kidney-injury anchor table with outcomes, one row per patient."""
    t = Tables(spark, root)
    return outcome_table(_onset(spark, root), t.patients, t.procedures_icd)


def persistence(anchors: DataFrame, series: DataFrame, days: float = 7, limit: float = 1.4) -> DataFrame:
    """Whether the value fell to ``limit`` or below in the open window (anchor, anchor + days).

    True if the window minimum is <= limit, false if larger or the window is empty, null when the
    admission has no readings at all. (A low minimum is labelled "persistent", as the study defines it.)
    """
    s = series.join(anchors.select("hadm_id", "restriction_time"), "hadm_id", "inner")
    d = micros_between("restriction_time", "charttime")
    in_window = (d > 0) & (d < int(days * DAY_US))
    agg = s.groupBy("hadm_id").agg(F.min(F.when(in_window, F.col("value"))).alias("mn"), F.count("*").alias("n"))
    flag = F.when(F.col("n").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("mn") <= limit, F.lit(False))
    )
    return anchors.select("hadm_id").join(agg, "hadm_id", "left").select("hadm_id", flag.alias("outcome_aki_persistent"))


def _cohort_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    anchors = outcome_table(_onset(spark, root, out_dir), t.patients, t.procedures_icd)
    series = creatinine_series(t.lab_events, cirrhosis_from_diagnoses(t.diagnoses_icd))
    return anchors, series


def aki_persistence(spark: SparkSession, root: str) -> DataFrame:
    """Persistence flag per anchor admission: creatinine at or below 1.4 within seven days after onset."""
    anchors, series = _cohort_rows(spark, root)
    return persistence(anchors, series)


def aki_cohort(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The whole kidney-injury cohort job; writes the anchor table (replacing earlier runs) and returns it."""
    anchors, series = _cohort_rows(spark, root, out_dir)
    anchors = store(anchors, "aki-outcomes")  # read several times below
    table = anchors.join(persistence(anchors, series), "hadm_id", "left").select(
        "subject_id", "hadm_id", "restriction_time", "death_interval", "outcome_death", "outcome_dialysis",
        "outcome_stage", "outcome_aki_persistent",
    )
    return write_table(table, output_dir(spark, root, out_dir) + "/aki_anchor")


# ---------------------------------------------------------------- demographics and extracts


def aki_demographics(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Gender flag, Yeo-Johnson standardised age in whole days / 365, and ethnicity per anchor admission.

    The ethnicity text (as stored) is the long form of its one-hot encoding. Writes the demographics table.
    """
    t = Tables(spark, root)
    cohort = aki_cohort(spark, root, out_dir)
    rows = (
        cohort.select("hadm_id")
        .join(t.admissions.select("hadm_id", "subject_id", "admittime", "ethnicity"), "hadm_id", "inner")
        .join(t.patients.select("subject_id", "gender", "dob"), "subject_id", "inner")
    )
    whole_days = F.floor(micros_between("dob", "admittime") / float(DAY_US))
    rows = rows.select(
        "hadm_id",
        F.when(F.col("gender") == "M", 1).otherwise(0).cast("int").alias("gender_male"),
        (whole_days / 365.0).alias("raw_age"),
        "ethnicity",
    )
    out = yeo_johnson_standardize(rows, "raw_age", out="age").select(
        "hadm_id", "gender_male", "raw_age", "age", "ethnicity"
    )
    return write_table(out, output_dir(spark, root, out_dir) + "/aki_demographics")


def default_code_map(prefix: str) -> "callable":
    return lambda itemid: F.concat(F.lit(prefix), itemid.cast("string"))


def extract_events(events: DataFrame, admissions: DataFrame, hadm: "Column", prefix: str,
                   code_map: DataFrame | None) -> DataFrame:
    """Numeric readings of the given admissions with the item code consolidated by a code map."""
    rows = events.select(
        hadm.alias("hadm_id"), "itemid", "charttime", plain_number("value").alias("value")
    ).where(F.col("hadm_id").isNotNull() & F.col("value").isNotNull() & F.col("charttime").isNotNull())
    rows = rows.join(admissions.select("hadm_id"), "hadm_id", "left_semi")
    if code_map is None:
        rows = rows.withColumn("item", default_code_map(prefix)(F.col("itemid")))
    else:
        rows = rows.join(F.broadcast(code_map.select("itemid", "item")), "itemid", "inner")
    return rows.select("hadm_id", "item", "charttime", "value").distinct()


def aki_dataset_extract(spark: SparkSession, root: str, out_dir: str | None = None,
                        code_map: DataFrame | None = None, cohort: DataFrame | None = None) -> DataFrame:
    """Chart and lab extracts of the anchor admissions with consolidated item codes.

    Writes both extracts (overwriting, so a rerun never duplicates rows) and returns their union. The
    default code map keeps every item under its own id, prefixed 'c' (chart) or 'l' (lab). ``cohort`` is the
    anchor table when the caller already built it.
    """
    t = Tables(spark, root)
    cohort = cohort if cohort is not None else aki_cohort(spark, root, out_dir)
    base = output_dir(spark, root, out_dir)
    chart = write_table(
        extract_events(t.chart_events, cohort, F.col("hadm_id"), "c", code_map), base + "/aki_chart_extract"
    )
    lab = write_table(
        extract_events(t.lab_events, cohort, F.col("hadm_id").cast("long"), "l", code_map),
        base + "/aki_lab_extract",
    )
    return chart.unionByName(lab).distinct()
