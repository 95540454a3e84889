"""Jobs over the probe manifest: parsed probes, GC content, probe annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genocall.functions.quality import gc_content
from genocall.operators import truth as truth_ops
from genocall.plans import inputs
from genocall.plans.sql_common import PAIRS_CTE
from genocall.sources.manifest import parse_manifest

PROBES_CTE = r"""
ml AS (SELECT line_no, regexp_replace(line, '\r$', '') AS text FROM manifest_lines),
mf AS (SELECT line_no, text, string_split(text, ',') AS f FROM ml),
hdr AS (SELECT arg_min(f, line_no) AS h, min(line_no) AS hdr_no FROM mf WHERE f[1] = 'ProbeID'),
en AS (SELECT min(line_no) AS end_no FROM mf, hdr WHERE line_no > hdr_no AND starts_with(text, '[')),
body AS (SELECT mf.*, hdr.h FROM mf, hdr, en
         WHERE line_no > hdr_no AND (end_no IS NULL OR line_no < end_no)
           AND length(trim(text)) > 0 AND len(f) = len(hdr.h)),
probes AS (
  SELECT line_no,
         nullif(f[list_position(h, 'ProbeID')], '') AS probe_id,
         nullif(f[list_position(h, 'Name')], '') AS snp_name,
         nullif(f[list_position(h, 'ProbeStrand')], '') AS strand,
         nullif(f[list_position(h, 'SNP')], '') AS snp,
         nullif(f[list_position(h, 'AlleleA_ProbeSeq')], '') AS probe_seq,
         nullif(f[list_position(h, 'Chr')], '') AS chrom,
         try_cast(nullif(f[list_position(h, 'MapInfo')], '') AS BIGINT) AS pos
  FROM body
)"""

PARSE_PROBE_MANIFEST_SQL = f"WITH {PROBES_CTE} SELECT * FROM probes"

PROBE_GC_CONTENT_SQL = f"""WITH {PROBES_CTE}
SELECT line_no, snp_name,
       CASE WHEN length(probe_seq) > 0 THEN
         (length(probe_seq) - length(regexp_replace(upper(probe_seq), '[GC]', '', 'g'))) * 100.0
         / length(probe_seq) END AS gc_content
FROM probes"""

ANNOTATE_PROBES_SQL = f"""WITH {PAIRS_CTE}, {PROBES_CTE}
SELECT p.run_id, p.snp_index, p.truth_run_id, p.snp_name, p.chrom, pr.probe_seq,
       CASE WHEN length(pr.probe_seq) > 0 THEN
         (length(pr.probe_seq) - length(regexp_replace(upper(pr.probe_seq), '[GC]', '', 'g'))) * 100.0
         / length(pr.probe_seq) END AS gc_content
FROM pairs p LEFT JOIN probes pr
  ON p.snp_name IS NOT DISTINCT FROM pr.snp_name AND p.chrom IS NOT DISTINCT FROM pr.chrom"""


def parse_probe_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per assay locus line of the vendor manifest."""
    return parse_manifest(inputs.manifest_lines(spark, data_dir))


def probe_gc_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent G or C in each allele-A probe sequence, case ignored."""
    probes = parse_manifest(inputs.manifest_lines(spark, data_dir))
    return probes.select("line_no", "snp_name", gc_content("probe_seq").alias("gc_content"))


def annotate_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each truth pair with its allele-A probe sequence and GC content."""
    probes = parse_manifest(inputs.manifest_lines(spark, data_dir))
    return truth_ops.annotate_probes(inputs.truth_pairs(spark, data_dir), probes)
