"""Accuracy, confusion matrices, per-class reports and other aggregates.

Every operator takes its grouping columns, so one job covers all models,
people and doses. Each first reduces the rows to a small per-group table
(a hash aggregate with partial aggregation map-side); anything further,
such as a second grouping level or a zero-filled label grid, works on that
small table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genocall.schema import LABELS, PROB_COLS
from genocall.session import bounded_broadcast


def _cols(by) -> list[str]:
    return list(by)


def two_level_accuracy(df: DataFrame, by: tuple[str, ...], right: Column) -> DataFrame:
    """Accuracy per (by, sample_id, input_ng) and per (by, sample_id).

    The sample level is rolled up from the small per-dose table, so the rows
    are read once. Output: *by, level, sample_id, input_ng, rows, correct, accuracy.
    """
    per_dose = (df.groupBy(*by, "sample_id", "input_ng")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(right).alias("correct")))
    per_sample = (per_dose.groupBy(*by, "sample_id")
                  .agg(F.sum("rows").alias("rows"), F.sum("correct").alias("correct"))
                  .withColumn("input_ng", F.lit(None).cast("double")))
    cols = [*by, "level", "sample_id", "input_ng", "rows", "correct"]
    out = (per_dose.withColumn("level", F.lit("sample_dose")).select(*cols)
           .unionByName(per_sample.withColumn("level", F.lit("sample")).select(*cols)))
    return out.withColumn("accuracy", F.col("correct") / F.col("rows"))


CELL_NAMES = ("n_aa", "n_ab", "n_bb")


def _cell(i: int, j: int) -> str:
    return f"_c{i}{j}"


def confusion_cells(df: DataFrame, by: tuple[str, ...], truth: str = "truth",
                    pred: str = "predicted") -> DataFrame:
    """One row per group with the nine (truth, prediction) counts as columns.

    A single conditional aggregate: every group of ``df`` appears, and a
    cell no row falls into is 0, so no label grid has to be joined in. Rows
    whose truth or prediction is not a genotype count in no cell.
    """
    cells = [F.count_if((F.col(truth) == t) & (F.col(pred) == p)).alias(_cell(i, j))
             for i, t in enumerate(LABELS) for j, p in enumerate(LABELS)]
    return df.groupBy(*by).agg(*cells)


def confusion_counts(df: DataFrame, by: tuple[str, ...], truth: str = "truth",
                     pred: str = "predicted") -> DataFrame:
    """3 x 3 counts of truth against prediction per group, zero cells included.

    Output: *by, truth, pred, n (one row per group and cell).
    """
    cells = confusion_cells(df, by, truth, pred)
    rows = F.array(*[F.struct(F.lit(t).alias(truth), F.lit(p).alias(pred), F.col(_cell(i, j)).alias("n"))
                     for i, t in enumerate(LABELS) for j, p in enumerate(LABELS)])
    return cells.select(*by, F.explode(rows).alias("_r")).select(*by, f"_r.{truth}", f"_r.{pred}", "_r.n")


def _safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def report_from_confusion(conf: DataFrame, by: tuple[str, ...], truth: str = "truth",
                          pred: str = "predicted", with_cells: bool = False) -> DataFrame:
    """The report of ``report_from_cells`` from a long confusion table
    (*by, truth, pred, n), as ``confusion_counts`` gives."""
    cells = [F.sum(F.when((F.col(truth) == t) & (F.col(pred) == p), F.col("n")).otherwise(0))
             .cast("bigint").alias(_cell(i, j))
             for i, t in enumerate(LABELS) for j, p in enumerate(LABELS)]
    return report_from_cells(conf.groupBy(*by).agg(*cells), by, with_cells)


def report_from_cells(cells: DataFrame, by: tuple[str, ...], with_cells: bool = False) -> DataFrame:
    """Precision, recall, F1 and support per label, plus accuracy, macro and
    weighted averages, from the one-row-per-group table of ``confusion_cells``.

    All six report rows of a group come from its one row by a single
    explode: no second aggregate, no union. A zero denominator gives 0.
    Output: *by, label, precision, recall, f1, support (and n_aa, n_ab,
    n_bb, the row of the confusion matrix, when ``with_cells``).
    """
    by = _cols(by)
    k = range(len(LABELS))
    c = {(i, j): F.col(_cell(i, j)) for i in k for j in k}
    total = reduce(lambda a, b: a + b, [c[i, j] for i in k for j in k])
    tp_all = reduce(lambda a, b: a + b, [c[i, i] for i in k])
    support = [reduce(lambda a, b: a + b, [c[i, j] for j in k]) for i in k]
    predicted = [reduce(lambda a, b: a + b, [c[j, i] for j in k]) for i in k]
    precision = [_safe_div(c[i, i], predicted[i]) for i in k]
    recall = [_safe_div(c[i, i], support[i]) for i in k]
    f1 = [_safe_div(2 * precision[i] * recall[i], precision[i] + recall[i]) for i in k]

    def row(label, p, r, f, sup, cells_of_row):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), sup.cast("bigint").alias("support"),
                        *[v.cast("bigint").alias(n) for v, n in zip(cells_of_row, CELL_NAMES)])

    nulls = [F.lit(None)] * len(CELL_NAMES)
    acc = _safe_div(tp_all, total)

    def mean(xs):
        return reduce(lambda a, b: a + b, xs) / F.lit(float(len(xs)))

    def weighted(xs):
        return _safe_div(reduce(lambda a, b: a + b, [x * s for x, s in zip(xs, support)]), total)

    rows = [row(lab, precision[i], recall[i], f1[i], support[i], [c[i, j] for j in k])
            for i, lab in enumerate(LABELS)]
    rows += [row("accuracy", acc, acc, acc, total, nulls),
             row("macro avg", mean(precision), mean(recall), mean(f1), total, nulls),
             row("weighted avg", weighted(precision), weighted(recall), weighted(f1), total, nulls)]
    out = cells.select(*by, F.explode(F.array(*rows)).alias("_r")).select(*by, "_r.*")
    if not with_cells:
        out = out.drop(*CELL_NAMES)
    return out


def p_true(truth: str = "truth") -> Column:
    t = F.col(truth)
    return (F.when(t == LABELS[0], F.col(PROB_COLS[0])).when(t == LABELS[1], F.col(PROB_COLS[1]))
            .when(t == LABELS[2], F.col(PROB_COLS[2])))


def clipped_neg_log(p: Column, eps: float = 1e-15) -> Column:
    return -F.log(F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps)))


def log_loss_levels(scored: DataFrame, by: tuple[str, ...] = ("model",)) -> DataFrame:
    """Mean -ln p(true class), clipped at 1e-15, per (by, sample, dose) and (by, sample)."""
    loss = clipped_neg_log(p_true())
    per_dose = (scored.groupBy(*by, "sample_id", "input_ng")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum(loss).alias("loss_sum")))
    per_sample = (per_dose.groupBy(*by, "sample_id")
                  .agg(F.sum("rows").alias("rows"), F.sum("loss_sum").alias("loss_sum"))
                  .withColumn("input_ng", F.lit(None).cast("double")))
    cols = [*by, "level", "sample_id", "input_ng", "rows", "loss_sum"]
    out = (per_dose.withColumn("level", F.lit("sample_dose")).select(*cols)
           .unionByName(per_sample.withColumn("level", F.lit("sample")).select(*cols)))
    return out.withColumn("log_loss", F.col("loss_sum") / F.col("rows")).drop("loss_sum")


def class_distribution(pairs: DataFrame, by: tuple[str, ...] = ("sample_id", "input_ng")) -> DataFrame:
    """Count and percent of each true genotype per group; absent classes give no row."""
    counts = pairs.groupBy(*by, "truth").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*by).agg(F.sum("n").alias("_total"))
    return (counts.join(totals, list(by))
            .withColumn("percent", F.col("n") * 100.0 / F.col("_total")).drop("_total"))


def error_score_histogram(pairs: DataFrame, bins: int = 10, value: str = "gc_score",
                          by: tuple[str, ...] = ("input_ng", "is_correct")) -> DataFrame:
    """Ten equal bins over each group's own range of ``value``, all bins listed.

    The maximum falls in the last bin; a constant group has one bin 0 with
    lo = hi = its value.
    """
    data = pairs.filter(F.col(value).isNotNull()).select(*by, value)
    ranges = data.groupBy(*by).agg(F.min(value).alias("lo_all"), F.max(value).alias("hi_all"),
                                   F.count(F.lit(1)).alias("cnt"))
    width = (F.col("hi_all") - F.col("lo_all")) / bins
    binned = (data.join(bounded_broadcast_ranges(ranges), list(by))
              .withColumn("bin", F.when(F.col("hi_all") == F.col("lo_all"), F.lit(0))
                          .otherwise(F.least(F.floor((F.col(value) - F.col("lo_all")) / width),
                                             F.lit(bins - 1)).cast("int")))
              .groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n")))
    spark = pairs.sparkSession
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    grid = (ranges.crossJoin(F.broadcast(all_bins))
            .filter((F.col("hi_all") != F.col("lo_all")) | (F.col("bin") == 0)))
    out = grid.join(binned, [*by, "bin"], "left")
    const = F.col("hi_all") == F.col("lo_all")
    return out.select(
        *by, "bin",
        F.when(const, F.col("lo_all")).otherwise(F.col("lo_all") + F.col("bin") * width).alias("lo"),
        F.when(const, F.col("hi_all")).otherwise(F.col("lo_all") + (F.col("bin") + 1) * width).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def bounded_broadcast_ranges(ranges: DataFrame) -> DataFrame:
    """One row per (dose, correctness); doses are not a fixed list, so the
    table is counted before it is broadcast."""
    return bounded_broadcast(ranges)


def reliability_curve(scored: DataFrame, by: tuple[str, ...] = ("model", "sample_id", "input_ng"),
                      edges: tuple[float, ...] = (0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Per group, in bins of top confidence closed on the right: n, mean
    confidence and share of right predictions. Empty bins are omitted."""
    conf = F.greatest(*[F.col(p) for p in PROB_COLS])
    bin_ = reduce(lambda a, b: a + b, [(conf > e).cast("int") for e in edges])
    return (scored.withColumns({"_conf": conf, "bin": bin_,
                                "_right": (F.col("predicted") == F.col("truth")).cast("double")})
            .groupBy(*by, "bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("_conf").alias("mean_confidence"),
                 F.avg("_right").alias("frac_correct")))


def locus_accuracy(pairs: DataFrame) -> DataFrame:
    """Per locus and dose: people, pairs, correct pairs and accuracy."""
    return (pairs.groupBy("snp_index", "input_ng")
            .agg(F.first("snp_name", ignorenulls=True).alias("snp_name"),
                 F.first("chrom", ignorenulls=True).alias("chrom"),
                 F.count_distinct("sample_id").alias("people"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if("is_correct").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def accuracy_by_run_attribute(pairs: DataFrame, runs: DataFrame, attribute: str) -> DataFrame:
    """Accuracy of the array's call per value of a scan attribute and dose.

    ``attribute`` is a text column of the scan table (chip slot, software
    version), compared with surrounding spaces trimmed. Pairs are first
    reduced to one row per run (rows, correct), so the join with the scan
    table pairs two per-run tables and never moves call rows. Attribute and
    dose come from the scan table; a run missing there has null attribute
    and dose. ``mean_run_accuracy`` weighs every scan equally, so one large
    run cannot hide an effect.
    """
    per_run = (pairs.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_correct").alias("correct")))
    attrs = runs.select("run_id", F.trim(attribute).alias(attribute), "input_ng")
    joined = per_run.join(attrs, "run_id", "left")
    return (joined.groupBy(attribute, "input_ng")
            .agg(F.count(F.lit(1)).alias("runs"), F.sum("rows").alias("rows"),
                 F.sum("correct").alias("correct"),
                 F.avg(F.col("correct") / F.col("rows")).alias("mean_run_accuracy"))
            .withColumn("accuracy", F.col("correct") / F.col("rows")))


def chip_position_effects(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Accuracy of the array's call per chip slot and dose."""
    return accuracy_by_run_attribute(pairs, runs, "chip_position")


def software_version_effects(pairs: DataFrame, runs: DataFrame) -> DataFrame:
    """Accuracy of the array's call per exporting software version and dose."""
    return accuracy_by_run_attribute(pairs, runs, "software_version")


def locus_dropout_by_dose(pairs: DataFrame, majority: float = 0.5) -> DataFrame:
    """Per locus, the highest dose at which the array's call is wrong for
    most people (accuracy below ``1 - majority``), null when none is.

    Accuracy is the share of people for whom at least half of the scans are
    right, so somebody who is scanned again and again counts once.

    Going down the titration, that is the dose where the locus first fails,
    which flags loci that fail early. Also: doses seen, failing doses, the
    accuracy at the dropout dose and the worst accuracy over all doses.
    The first aggregate is per locus, dose and person (partial aggregation
    before the shuffle); the others work on ever smaller tables.
    """
    works = F.avg(F.col("is_correct").cast("int")) >= 0.5
    per_person = (pairs.groupBy("snp_index", "input_ng", "sample_id")
                  .agg(F.min("snp_name").alias("snp_name"), F.min("chrom").alias("chrom"), works.alias("works")))
    per_dose = (per_person.groupBy("snp_index", "input_ng")
                .agg(F.min("snp_name").alias("snp_name"), F.min("chrom").alias("chrom"),
                     (F.count_if("works") / F.count(F.lit(1))).alias("accuracy")))
    failing = F.col("accuracy") < F.lit(1.0 - majority)
    fail_dose = F.when(failing, F.col("input_ng"))
    return (per_dose.groupBy("snp_index")
            .agg(F.min("snp_name").alias("snp_name"), F.min("chrom").alias("chrom"),
                 F.count(F.lit(1)).alias("doses"), F.count_if(failing).alias("failing_doses"),
                 F.max(fail_dose).alias("dropout_ng"),
                 F.max_by("accuracy", fail_dose).alias("dropout_accuracy"),
                 F.min("accuracy").alias("worst_accuracy")))


def consensus_genotypes(scored: DataFrame) -> DataFrame:
    """One genotype for each person and locus from all low-input scans, as labs repeat tests of scarce DNA.

    Class probabilities are multiplied over the scans, as sums of logarithms:
    the products of hundreds of scans lie below the smallest double.
    """
    keys = ("model", "sample_id", "snp_index", "truth_run_id")
    logs = [F.sum(F.ln(F.greatest(F.col(p), F.lit(5e-324)))).alias(f"_{p}") for p in PROB_COLS]
    votes = [F.count_if(F.col("predicted") == label).alias(f"_votes{k}") for k, label in enumerate(LABELS)]
    sums = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("scans"), F.first("truth").alias("truth"), *logs, *votes)
    top = F.greatest(*[F.col(f"_{p}") for p in PROB_COLS])
    powers = sums.withColumns({p: F.exp(F.col(f"_{p}") - top) for p in PROB_COLS})
    total = F.col(PROB_COLS[0]) + F.col(PROB_COLS[1]) + F.col(PROB_COLS[2])
    shares = powers.withColumns({p: F.col(p) / total for p in PROB_COLS})
    near = F.greatest(*PROB_COLS) - 1e-9
    pick = F.when(F.col(PROB_COLS[0]) >= near, 0).when(F.col(PROB_COLS[1]) >= near, 1).otherwise(2)
    return shares.withColumn("_pick", pick).select(
        *keys, "scans", *PROB_COLS, F.get(F.array(*map(F.lit, LABELS)), F.col("_pick")).alias("predicted"), "truth",
        F.get(F.array(*[F.col(f"_votes{k}") for k in range(len(LABELS))]), F.col("_pick")).alias("agreeing"))


def dose_accuracy_curve(scored: DataFrame) -> DataFrame:
    """Per model and dose over the given people: array and model accuracy."""
    return (scored.groupBy("model", "input_ng")
            .agg(F.count_distinct("sample_id").alias("people"),
                 F.count(F.lit(1)).alias("rows"),
                 F.avg((F.col("called") == F.col("truth")).cast("double")).alias("array_accuracy"),
                 F.avg((F.col("predicted") == F.col("truth")).cast("double")).alias("model_accuracy")))


def majority_baseline(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """Accuracy of always predicting the training people's most frequent truth."""
    # Person lists grow with the number of people: counted before broadcast.
    train = pairs.join(bounded_broadcast(sides.filter(F.col("side") == "train").select("sample_id")),
                       "sample_id", "left_semi")
    order = F.when(F.col("truth") == LABELS[0], 0).when(F.col("truth") == LABELS[1], 1).otherwise(2)
    majority = (train.filter(F.col("truth").isin(*LABELS)).groupBy("truth")
                .agg(F.count(F.lit(1)).alias("n"))
                .agg(F.max_by("truth", F.struct(F.col("n"), -order)).alias("majority")))
    test = pairs.join(bounded_broadcast(sides.filter(F.col("side") == "test").select("sample_id")),
                      "sample_id", "left_semi")
    return (test.crossJoin(F.broadcast(majority))
            .groupBy("sample_id", "input_ng", "majority")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("truth") == F.col("majority")).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("rows"))
            .select("sample_id", "input_ng", "majority", "rows", "correct", "accuracy"))
