"""Reading the array software's delimited call export.

The software writes one tab-separated text table per export, with a header
row whose names carry spaces and punctuation ("SNP Name", "GC Score",
"Allele1 - AB") and vary a little between versions, as does the order of the
columns. Each file is therefore read by its own header: names are matched to
the study's columns ignoring case, spaces and punctuation, and a file's
fields are looked up by the places that its header gives. A value that does
not parse becomes null, so validation can quarantine its row instead of the
whole read failing; columns that an export lacks are null.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.schema import GENOTYPE_CALLS
from genocall.session import bounded_broadcast

# What the text reader puts for an empty field; no export holds this text.
NO_VALUE = "\u0000"
# Spark names one file with one or with three slashes after the scheme.
ONE_SLASH = "^([a-z0-9]+:)/+"

# Export header names (and the study's own names) after normalisation:
# lower case, letters and digits only. Both spellings map to one column.
HEADER_NAMES = {
    "runid": "run_id",
    "externalsampleid": "sample_id", "sampleid": "sample_id",
    "dnainputng": "input_ng", "inputng": "input_ng",
    "snpindex": "snp_index",
    "snpname": "snp_name",
    "chr": "chrom", "chrom": "chrom",
    "position": "pos", "pos": "pos",
    "family": "family",
    "relationship": "relationship",
    "allele1ab": "allele1_ab",
    "allele2ab": "allele2_ab",
    "gcscore": "gc_score",
    "gtscore": "gt_score",
    "clustersep": "cluster_sep",
    "theta": "theta",
    "r": "r",
    "x": "x",
    "y": "y",
    "xraw": "x_raw",
    "yraw": "y_raw",
    "exportedat": "exported_at",
}


def header_key(name: str) -> str:
    """A header reduced to lower-case letters and digits."""
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _plain_uri(file: str) -> str:
    return re.sub(ONE_SLASH, r"\1/", file)


def column_places(header: str, sep: str) -> list[int | None]:
    """Where each declared call column stands in a header line; None if it is missing.

    When two headers map to one name, the first keeps it.
    """
    names = [HEADER_NAMES.get(header_key(name)) for name in header.split(sep)]
    return [names.index(f.name) if f.name in names else None for f in GENOTYPE_CALLS.fields]


def header_lines(spark: SparkSession, files: list[str]) -> list[str]:
    """The first line of each file, read by Spark's driver: a few hundred bytes each."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(max_workers=16) as pool:
        return list(pool.map(first_line, files))


def read_call_export(spark: SparkSession, path: str | list[str], sep: str = "\t", line_breaks: bool = True) -> DataFrame:
    """Read delimited call exports (files, a folder or a pattern) as raw calls.

    Outer spaces are kept (padded alleles are part of what validation sees). An
    empty field is null, a quoted empty field is empty text. Fields may hold line
    breaks, so each file is read by one task; without ``line_breaks`` large files
    are split over tasks.
    """
    files = spark.read.text(path).inputFiles()
    headers = header_lines(spark, files)
    width = max((len(header.split(sep)) for header in headers), default=1)
    places = spark.createDataFrame([(_plain_uri(file), column_places(header, sep)) for file, header in zip(files, headers)],
                                   "file string, places array<int>")
    fields = [f"_field{i}" for i in range(width)]
    text = (spark.read.schema(", ".join(f"{name} string" for name in fields))
            # Each file's header line is skipped, not compared with the schema.
            .option("header", True).option("enforceSchema", True).option("sep", sep).option("multiLine", line_breaks)
            .option("quote", '"').option("escape", '"').option("nullValue", NO_VALUE).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    file = F.regexp_replace("_metadata.file_path", ONE_SLASH, "$1/")
    # One row for each file.
    placed = text.select(F.array(*fields).alias("fields"), file.alias("file")).join(bounded_broadcast(places), "file")
    return placed.select(*(F.get("fields", F.col("places")[i]).try_cast(f.dataType).alias(f.name)
                           for i, f in enumerate(GENOTYPE_CALLS.fields)))
