"""Classifiers and scoring. Every model returns the same scored table:
row keys, ``truth``, ``p_aa``, ``p_ab``, ``p_bb``, ``predicted`` and ``model``,
so evaluation never depends on which model produced it."""
