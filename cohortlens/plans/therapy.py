"""Reports on admissions with renal replacement therapy.

Outcomes, what was known at the start, fluid balance, panel size, and the newest steps of the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import micros_between, plain_number, trimmed
from cohortlens.functions.columns import MICROS_PER_DAY
from cohortlens.operators.bins import HOUR_US, split_at_anchor, time_bins
from cohortlens.plans.aki import creatinine_readings, weight_extract
from cohortlens.plans.renal import (
    BIN_HOURS, FAMILY_FUNCS, URINE_ITEMS, AllTherapyTables, family_events, renal_replacement_cohort, urine_rows,
)
from cohortlens.sources import Tables, store

PANEL_DAYS = 7
PANEL_WIDTHS = (1, 2, 6, 12, 24)


def discharge_outcomes(cohort: DataFrame, admissions: DataFrame, readings: DataFrame) -> DataFrame:
    """Survival, freedom from therapy and creatinine up to discharge, per cohort admission that has a record.

    Greatest values are not changed by repeated readings, so these are not removed first.
    """
    stays = cohort.join(admissions.select("hadm_id", "dischtime", "hospital_expire_flag"), "hadm_id")
    ends = admissions.join(cohort, "hadm_id", "left_semi").select("hadm_id", "dischtime")
    creatinine = readings.join(ends, "hadm_id").where(F.col("charttime") <= F.col("dischtime")).groupBy("hadm_id").agg(
        F.max("value").alias("peak_creatinine"),
        F.max(F.struct("charttime", "value"))["value"].alias("discharge_creatinine"))
    alive = F.coalesce(F.col("hospital_expire_flag") != 1, F.lit(True))
    free = F.col("endtime") <= F.col("dischtime")
    return stays.join(creatinine, "hadm_id", "left").select(
        "hadm_id", "subject_id", "outcome_death", alive.alias("outcome_alive"), free.alias("outcome_therapy_free"),
        (alive & free).alias("outcome_composite"), "peak_creatinine", "discharge_creatinine")


def therapy_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Every outcome of the therapy study per admission: death, discharge alive and off therapy, creatinine."""
    t = Tables(spark, root)
    return discharge_outcomes(renal_replacement_cohort(spark, root), t.admissions, creatinine_readings(t.lab_events))


def last_known(chart_events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per admission and item, the latest reading that was both charted and stored by the therapy start."""
    starts = cohort.groupBy("hadm_id").agg(F.min("starttime").alias("start"))
    readings = chart_events.select("hadm_id", "itemid", "row_id", "charttime", "storetime",
                                   plain_number("value").alias("value")).where(F.col("value").isNotNull())
    known = readings.join(starts, "hadm_id").where(
        (F.col("charttime") <= F.col("start")) & (F.col("storetime") <= F.col("start")))
    last = known.groupBy("hadm_id", "itemid").agg(
        F.max(F.struct("charttime", "storetime", "row_id", "value", "start")).alias("r"))
    return last.select("hadm_id", "itemid", "r.row_id", "r.charttime", "r.value",
                       (micros_between("r.charttime", "r.start") / float(HOUR_US)).alias("hours_old"))


def known_at_start(spark: SparkSession, root: str) -> DataFrame:
    """What the bedside system knew when therapy began, free of readings that were stored later."""
    return last_known(Tables(spark, root).chart_events, renal_replacement_cohort(spark, root))


def panel_sizes(events: DataFrame, anchors: DataFrame, days: float, widths: tuple[int, ...]) -> DataFrame:
    """Size and emptiness of the after-side panel at each bin width, without building any panel.

    A panel is the product of its admissions, steps and features, so it follows from the number of each. Only
    filled bins are counted one by one.
    """
    spark = events.sparkSession
    after = split_at_anchor(events, anchors, "ts", "starttime").where("side = 'after'")
    # One row per moment of a series, written because the start of each series is taken from it as well.
    moments = store(after.select("hadm_id", "family", "item", "offset_us").distinct(), "panel-moments")
    series = ["hadm_id", "family", "item"]
    starts = moments.groupBy(*series).agg(F.min("offset_us").alias("t0"))
    options = F.array(*[F.struct(F.lit(w).alias("width_hours"), F.lit(int(days * 24 // w)).alias("max_steps"))
                        for w in widths])
    bins = moments.join(starts, series).withColumn("w", F.explode(options)).select(
        *series, "w.width_hours", "w.max_steps",
        F.expr(f"(offset_us - t0) div (w.width_hours * {HOUR_US})").alias("bin"),
    ).where("bin < max_steps").drop("max_steps").distinct()
    bins = store(bins, "panel-filled-bins")

    families = F.create_map(*[F.lit(x) for name, funcs in FAMILY_FUNCS.items() for x in (name, len(funcs))])
    shape = bins.groupBy("width_hours", "family").agg(
        (F.max("bin") + 1).alias("steps"), F.countDistinct("item").alias("items"))
    counted = F.col("family").isin([name for name, funcs in FAMILY_FUNCS.items() if "n" in funcs])
    shape = shape.groupBy("width_hours").agg(
        F.min("steps").alias("keep"), F.sum(F.col("items") * families[F.col("family")]).alias("features"),
        F.sum(F.when(counted, F.col("items")).otherwise(0)).alias("counts"))
    whole = starts.groupBy("hadm_id").agg(F.countDistinct("family").alias("n")).where(F.col("n") == len(FAMILY_FUNCS))
    filled = bins.where(counted).join(whole, "hadm_id", "left_semi").join(F.broadcast(shape), "width_hours").where(
        "bin < keep").groupBy("width_hours").agg(F.count(F.lit(1)).alias("filled"))

    wanted = spark.createDataFrame([(w, int(days * 24 // w)) for w in widths], "width_hours int, max_steps int")
    people = whole.agg(F.count(F.lit(1))).scalar()
    sizes = wanted.join(shape, "width_hours", "left").join(filled, "width_hours", "left").select(
        "width_hours", "max_steps", F.when(F.col("keep") > 0, people).otherwise(0).alias("admissions"),
        F.coalesce("keep", F.lit(0)).alias("keep"), "features", "counts", F.coalesce("filled", F.lit(0)).alias("filled"))
    steps = F.col("admissions") * F.col("keep")
    return sizes.select(
        "width_hours", "max_steps", "admissions", steps.alias("steps"),
        F.coalesce(steps * F.col("features"), F.lit(0)).alias("cells"),
        (1 - F.try_divide(F.col("filled"), steps * F.col("counts"))).alias("empty_share"))


def panel_width_report(spark: SparkSession, root: str, days: float = PANEL_DAYS,
                       widths: tuple[int, ...] = PANEL_WIDTHS) -> DataFrame:
    """How large and how empty the therapy panel gets at each bin width, to choose one before building it."""
    anchors = renal_replacement_cohort(spark, root)
    return panel_sizes(family_events(Tables(spark, root), anchors), anchors, days, widths)


# ---------------------------------------------------------------- newest panel steps


def last_steps(events: DataFrame, anchors: DataFrame, n: int, width_hours: float = BIN_HOURS) -> DataFrame:
    """``(hadm_id, back, feature, step, value)``: the last ``n`` steps of every stay, its last recorded one first.

    Steps are bins since the therapy start. One is recorded if any series has a reading in it (urine: a volume). Every
    feature of the panel appears at every step, with 0 where it has no value.
    """
    after = split_at_anchor(events, anchors, "ts", "starttime").where("side = 'after'")
    series = ["hadm_id", "family", "item"]
    bins = store(time_bins(after, [*series, "side"], width_hours=width_hours), "therapy-bins")
    counted = F.col("family").isin([name for name, funcs in FAMILY_FUNCS.items() if "n" in funcs])
    recorded = F.when(counted, F.col("n") > 0).otherwise(F.col("total") != 0)
    last = bins.where(recorded).groupBy("hadm_id").agg(F.max("step").alias("last"))
    # The catalogue of series bounds this array.
    items = bins.agg(F.collect_set(F.struct("family", "item"))).scalar()
    grid = last.select("hadm_id", "last", F.explode(F.sequence(F.lit(0), F.least("last", F.lit(n - 1)))).alias("back")).select(
        "hadm_id", "back", (F.col("last") - F.col("back")).alias("step"), F.explode(items).alias("i")).select(
        "hadm_id", "back", "step", "i.family", "i.item")
    cells = grid.join(bins.drop("side"), [*series, "step"], "left")
    values = None
    for family, funcs in FAMILY_FUNCS.items():
        own = F.array(*[F.struct(F.lit(f).alias("func"), F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias("value"))
                        for f in funcs])
        values = (F if values is None else values).when(F.col("family") == family, own)
    return cells.select("hadm_id", "back", "step", "item", F.explode(values).alias("c")).select(
        "hadm_id", F.col("back").cast("int"), F.concat_ws("_", "item", "c.func").alias("feature"), "step", "c.value")


def latest_steps(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """The last ``n`` panel steps of every therapy stay, from which a forecast goes on. Reads both bedside systems."""
    t = AllTherapyTables(spark, root)
    anchors = renal_replacement_cohort(spark, root, tables=t)
    return last_steps(family_events(t, anchors), anchors, n)


# ---------------------------------------------------------------- fluid balance


def daily_intake(infusions: DataFrame, starts: DataFrame) -> DataFrame:
    """``(hadm_id, day, intake_ml)`` per infusion and day: each amount in ml, spread evenly over the time it ran."""
    rows = infusions.where(F.col("amount").isNotNull() & (F.lower(trimmed("amountuom")) == "ml")).join(starts, "hadm_id")
    begin, end = micros_between("start", "starttime"), micros_between("start", "endtime")
    rows = rows.select("hadm_id", "amount", begin.alias("a"), F.greatest(end, begin).alias("b"))
    day = lambda us: F.floor(F.expr(us) / float(MICROS_PER_DAY)).cast("int")
    # The moment at which an infusion ends no longer belongs to it.
    rows = rows.withColumn("day", F.explode(F.sequence(day("a"), day("greatest(a, b - 1)"))))
    first = F.col("day").cast("long") * MICROS_PER_DAY
    inside = F.least("b", first + MICROS_PER_DAY) - F.greatest("a", first)
    share = F.when(F.col("b") > F.col("a"), inside / (F.col("b") - F.col("a"))).otherwise(1.0)
    return rows.select("hadm_id", "day", (F.col("amount") * share).alias("intake_ml"))


def daily_output(outputs: DataFrame, starts: DataFrame) -> DataFrame:
    """``(hadm_id, day, output_ml)`` per charted volume; urine that was charted twice counts once."""
    others = outputs.where(~F.col("itemid").isin(URINE_ITEMS) & F.col("value").isNotNull()).select("hadm_id", "charttime", "value")
    rows = urine_rows(outputs, starts).select("hadm_id", "charttime", "value").unionByName(others).join(starts, "hadm_id")
    day = F.floor(micros_between("start", "charttime") / float(MICROS_PER_DAY)).cast("int")
    return rows.select("hadm_id", day.alias("day"), F.col("value").alias("output_ml"))


def fluid_balance(spark: SparkSession, root: str) -> DataFrame:
    """Fluid in, fluid out and the running overload (percent of body weight) per therapy stay and day since its start.

    Days are spans of 24 hours; -1 is the last one before therapy. Days without any infusion or output have no row.
    """
    t = AllTherapyTables(spark, root)
    starts = store(renal_replacement_cohort(spark, root, tables=t).groupBy("hadm_id").agg(
        F.min("starttime").alias("start")), "therapy-starts")
    flows = daily_intake(t.input_events, starts).unionByName(daily_output(t.output_events, starts), allowMissingColumns=True)
    days = flows.groupBy("hadm_id", "day").agg(*[
        F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("intake_ml", "output_ml")])
    so_far = Window.partitionBy("hadm_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum(F.col("intake_ml") - F.col("output_ml")).over(so_far)
    weights = weight_extract(spark, root).select("hadm_id", "weight")
    return days.withColumn("balance_ml", balance).join(weights, "hadm_id", "left").select(
        "hadm_id", "day", "intake_ml", "output_ml", "balance_ml",
        F.when(F.col("weight") > 0, F.col("balance_ml") / (10 * F.col("weight"))).alias("overload_pct"))
