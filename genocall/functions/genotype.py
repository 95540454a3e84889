"""Genotype strings, their fixed codes and one-hot columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from genocall.schema import LABELS, PROB_COLS


# Characters treated as padding around exported text: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\f\r"


def trimmed(c: Column) -> Column:
    """``c`` without leading or trailing whitespace (a plain trim, no regex)."""
    return F.btrim(c, F.lit(WHITESPACE))


def _trimmed_upper(c: Column) -> Column:
    return F.upper(trimmed(c))


def combine_alleles(a1: Column | str, a2: Column | str) -> Column:
    """Join two allele columns into one genotype such as ``A B``.

    Alleles are trimmed and upper-cased first. ``concat`` (not
    ``concat_ws``) keeps a null allele visible as a null genotype.
    """
    return F.concat(_trimmed_upper(F.col(a1) if isinstance(a1, str) else a1), F.lit(" "),
                    _trimmed_upper(F.col(a2) if isinstance(a2, str) else a2))


def called_code(c: Column | str) -> Column:
    """Fixed code of a genotype: A A = 0, A B = 1, B B = 2, else null."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for code, label in reversed(list(enumerate(LABELS))):
        expr = F.when(c == label, F.lit(code)).otherwise(expr)
    return expr


def decode_label(code: Column | str) -> Column:
    """Genotype string of a code 0, 1 or 2."""
    code = F.col(code) if isinstance(code, str) else code
    return F.element_at(F.array(*[F.lit(v) for v in LABELS]), code.cast("int") + 1)


def one_hot(c: Column | str) -> list[Column]:
    """Three 0/1 indicator columns, one per genotype, none dropped.

    A null genotype gives nulls; any other string gives zeros.
    """
    c = F.col(c) if isinstance(c, str) else c
    return [(c == label).cast("double") for label in LABELS]


def predicted_from_probs(p_aa: str = PROB_COLS[0], p_ab: str = PROB_COLS[1],
                         p_bb: str = PROB_COLS[2]) -> Column:
    """Most probable genotype; ties go to the order A A, A B, B B."""
    a, b, c = F.col(p_aa), F.col(p_ab), F.col(p_bb)
    return (F.when((a >= b) & (a >= c), F.lit(LABELS[0]))
            .when(b >= c, F.lit(LABELS[1]))
            .otherwise(F.lit(LABELS[2])))


def nucleotides(genotype: str, snp: str) -> Column:
    """The genotype in nucleotide letters, by the probe's '[X/Y]' (X for allele A, Y for B).

    Null when the probe has another form or there is none.
    """
    bases = F.upper(F.btrim(F.col(snp), F.lit(" \t\r\n")))
    pair = F.translate(F.replace(F.col(genotype), F.lit(" "), F.lit("")), "AB", "12")
    spelt = F.replace(F.replace(pair, F.lit("1"), F.substring(bases, 2, 1)), F.lit("2"), F.substring(bases, 4, 1))
    return F.when(bases.rlike(r"^\[[ACGT]/[ACGT]\]$"), spelt)
