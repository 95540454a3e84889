"""Shared DuckDB SQL fragments: the clean-call and truth-pair steps as CTEs.

The fragments restate the cleaning rules independently of the Spark code so
the reference SQL of each job can be checked against it.
"""

# Clean calls: valid rows, normalised, latest export per (run_id, snp_index).
CLEAN_CTE = r"""
raw_n AS (
  SELECT *,
         upper(regexp_replace(allele1_ab, '^\s+|\s+$', '', 'g')) AS a1,
         upper(regexp_replace(allele2_ab, '^\s+|\s+$', '', 'g')) AS a2
  FROM genotype_calls
),
valid AS (
  SELECT run_id, sample_id, input_ng, snp_index,
         regexp_replace(snp_name, '^\s+|\s+$', '', 'g') AS snp_name,
         nullif(regexp_replace(chrom, '^\s+|\s+$', '', 'g'), '') AS chrom,
         pos, family, relationship, a1 || ' ' || a2 AS called,
         CASE WHEN isnan(gc_score) THEN NULL ELSE gc_score END AS gc_score,
         CASE WHEN isnan(gt_score) THEN NULL ELSE gt_score END AS gt_score,
         CASE WHEN isnan(cluster_sep) THEN NULL ELSE cluster_sep END AS cluster_sep,
         CASE WHEN isnan(theta) THEN NULL ELSE theta END AS theta,
         CASE WHEN isnan(r) THEN NULL ELSE r END AS r,
         CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
         CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         x_raw, y_raw, exported_at
  FROM raw_n
  WHERE run_id IS NOT NULL AND sample_id IS NOT NULL AND input_ng IS NOT NULL
    AND snp_index IS NOT NULL AND NOT isnan(input_ng) AND input_ng > 0
    AND a1 IN ('A', 'B', '-') AND a2 IN ('A', 'B', '-') AND ((a1 = '-') = (a2 = '-'))
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, snp_index
        ORDER BY exported_at DESC, gc_score DESC NULLS LAST, called ASC,
                 sample_id DESC NULLS LAST, input_ng DESC NULLS LAST, snp_name DESC NULLS LAST,
                 chrom DESC NULLS LAST, pos DESC NULLS LAST, family DESC NULLS LAST,
                 relationship DESC NULLS LAST, gt_score DESC NULLS LAST,
                 cluster_sep DESC NULLS LAST, theta DESC NULLS LAST, r DESC NULLS LAST,
                 x DESC NULLS LAST, y DESC NULLS LAST, x_raw DESC NULLS LAST,
                 y_raw DESC NULLS LAST) AS rn
    FROM valid) WHERE rn = 1
)"""

# Truth pairs: usable calls joined null-safe to the same person's 50 ng call.
PAIRS_CTE = CLEAN_CTE + r""",
usable AS (
  SELECT * FROM clean WHERE called <> '- -' AND coalesce(chrom NOT IN ('X', 'XY'), true)
),
pairs AS (
  SELECT l.run_id, l.snp_index, t.run_id AS truth_run_id, l.sample_id, l.input_ng,
         l.snp_name, l.chrom, l.pos, l.family, l.relationship, l.called,
         t.called AS truth, l.called = t.called AS is_correct, l.gc_score, l.gt_score,
         l.cluster_sep, l.theta, l.r, l.x, l.y, l.x_raw, l.y_raw
  FROM usable l JOIN usable t
    ON t.input_ng = 50 AND l.input_ng <> 50
   AND l.sample_id IS NOT DISTINCT FROM t.sample_id AND l.chrom IS NOT DISTINCT FROM t.chrom
   AND l.pos IS NOT DISTINCT FROM t.pos AND l.snp_name IS NOT DISTINCT FROM t.snp_name
   AND l.family IS NOT DISTINCT FROM t.family
   AND l.relationship IS NOT DISTINCT FROM t.relationship
)"""

# Scored pairs of the stand-in model (theta as a thousandth-scale position).
SCORED_CTE = PAIRS_CTE + r""",
w AS (
  SELECT *, 45.0 * (1 + greatest(0.0, 500.0 - abs(1000.0 * theta - 50.0))
                      * greatest(0.0, 500.0 - abs(1000.0 * theta - 50.0))) AS w_aa,
            25.0 * (1 + greatest(0.0, 500.0 - abs(1000.0 * theta - 500.0))
                      * greatest(0.0, 500.0 - abs(1000.0 * theta - 500.0))) AS w_ab,
            30.0 * (1 + greatest(0.0, 500.0 - abs(1000.0 * theta - 950.0))
                      * greatest(0.0, 500.0 - abs(1000.0 * theta - 950.0))) AS w_bb
  FROM pairs WHERE theta IS NOT NULL
),
scored AS (
  SELECT run_id, snp_index, truth_run_id, sample_id, input_ng, snp_name, called, truth,
         gc_score, theta, 'stand_in' AS model,
         w_aa / (w_aa + w_ab + w_bb) AS p_aa, w_ab / (w_aa + w_ab + w_bb) AS p_ab,
         w_bb / (w_aa + w_ab + w_bb) AS p_bb,
         CASE WHEN w_aa >= w_ab AND w_aa >= w_bb THEN 'A A'
              WHEN w_ab >= w_bb THEN 'A B' ELSE 'B B' END AS predicted
  FROM w
)"""

# Sides from the sample sheet: test, excluded (null split) or train.
SIDES_CTE = r"""
sheet AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY registered_at DESC) AS rn
    FROM sample_sheet) WHERE rn = 1
),
pair_counts AS (SELECT sample_id, count(*) AS rows FROM pairs GROUP BY sample_id),
sides AS (
  SELECT p.sample_id,
         CASE WHEN s.sample_id IS NOT NULL AND s.split IS NULL THEN 'excluded'
              WHEN lower(trim(s.split)) = 'test' THEN 'test' ELSE 'train' END AS side,
         p.rows
  FROM pair_counts p LEFT JOIN sheet s ON p.sample_id = s.sample_id
)"""


def report_sql(source: str, groups: list[str], with_cells: bool = False) -> str:
    """SQL CTEs computing the per-class report from ``source`` (groups, truth, call).

    Ends with a CTE named ``report`` holding groups, label, precision,
    recall, f1, support (and n_aa, n_ab, n_bb).
    """
    g = ", ".join(groups)
    gq = ", ".join(f"gr.{c}" for c in groups)
    on = " AND ".join(f"c.{c} IS NOT DISTINCT FROM gr.{c}" for c in groups)
    cells = (", sum(n) FILTER (WHERE truth = l.lab AND call = 'A A') AS n_aa"
             ", sum(n) FILTER (WHERE truth = l.lab AND call = 'A B') AS n_ab"
             ", sum(n) FILTER (WHERE truth = l.lab AND call = 'B B') AS n_bb")
    cell_sel = ", n_aa::BIGINT AS n_aa, n_ab::BIGINT AS n_ab, n_bb::BIGINT AS n_bb" if with_cells else ""
    null_cells = ", NULL::BIGINT AS n_aa, NULL::BIGINT AS n_ab, NULL::BIGINT AS n_bb" if with_cells else ""
    return f"""
labs AS (SELECT * FROM (VALUES ('A A'), ('A B'), ('B B')) v(lab)),
grp AS (SELECT DISTINCT {g} FROM {source}),
cnt AS (SELECT {g}, truth, call, count(*) AS n FROM {source}
        WHERE truth IN ('A A', 'A B', 'B B') AND call IN ('A A', 'A B', 'B B') GROUP BY ALL),
conf AS (SELECT {gq}, t.lab AS truth, p.lab AS call, coalesce(c.n, 0) AS n
         FROM grp gr CROSS JOIN labs t CROSS JOIN labs p
         LEFT JOIN cnt c ON {on} AND c.truth = t.lab AND c.call = p.lab),
per AS (SELECT {g}, l.lab AS label,
          sum(n) FILTER (WHERE truth = l.lab AND call = l.lab) AS tp,
          sum(n) FILTER (WHERE truth = l.lab) AS sup,
          sum(n) FILTER (WHERE call = l.lab) AS pp {cells}
        FROM conf CROSS JOIN labs l GROUP BY ALL),
lab_rows AS (SELECT *, coalesce(tp / nullif(pp, 0), 0.0) AS prec, coalesce(tp / nullif(sup, 0), 0.0) AS rec
             FROM per),
lab_rows2 AS (SELECT *, coalesce(2 * prec * rec / nullif(prec + rec, 0), 0.0) AS f FROM lab_rows),
tot AS (SELECT {g}, sum(sup) AS total, sum(tp) AS tp_all, avg(prec) AS m_p, avg(rec) AS m_r,
               avg(f) AS m_f, sum(prec * sup) AS w_p, sum(rec * sup) AS w_r, sum(f * sup) AS w_f
        FROM lab_rows2 GROUP BY ALL),
report AS (
  SELECT {g}, label, prec::DOUBLE AS precision, rec::DOUBLE AS recall, f::DOUBLE AS f1,
         sup::BIGINT AS support {cell_sel} FROM lab_rows2
  UNION ALL
  SELECT {g}, 'accuracy', coalesce(tp_all / nullif(total, 0), 0.0), coalesce(tp_all / nullif(total, 0), 0.0),
         coalesce(tp_all / nullif(total, 0), 0.0), total::BIGINT {null_cells} FROM tot
  UNION ALL
  SELECT {g}, 'macro avg', m_p, m_r, m_f, total::BIGINT {null_cells} FROM tot
  UNION ALL
  SELECT {g}, 'weighted avg', coalesce(w_p / nullif(total, 0), 0.0), coalesce(w_r / nullif(total, 0), 0.0),
         coalesce(w_f / nullif(total, 0), 0.0), total::BIGINT {null_cells} FROM tot
)"""


# Stand-in scores with Phred values (natural log) and their maximum.
PHRED_CTE = SCORED_CTE + r""",
ph AS (
  SELECT *,
    CASE WHEN p_aa >= 1 THEN 'Infinity'::DOUBLE ELSE -10.0 * ln(1 - p_aa) + 0.0 END AS phred_aa,
    CASE WHEN p_ab >= 1 THEN 'Infinity'::DOUBLE ELSE -10.0 * ln(1 - p_ab) + 0.0 END AS phred_ab,
    CASE WHEN p_bb >= 1 THEN 'Infinity'::DOUBLE ELSE -10.0 * ln(1 - p_bb) + 0.0 END AS phred_bb
  FROM scored
),
phm AS (SELECT *, greatest(phred_aa, phred_ab, phred_bb) AS max_phred FROM ph)"""
