"""Injury reasons to injury groups by ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import normalize_text

# Injury groups with their keywords, in the order they are tested. A reason
# falls in the first group with a keyword occurring anywhere in its normalized
# text, so "cruciate ligament tear" is muscle (it contains "tear") and
# "whiplash" is joint_cartilage (it contains "hip").
INJURY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("muscle", ("muscle", "strain", "tear", "fiber", "hamstring", "calf", "adductor", "groin",
                "quadriceps", "fatigue", "stiffness", "sore")),
    ("ligament", ("ligament", "acl", "mcl", "cruciate", "syndesm", "collateral", "sprain")),
    ("tendon", ("tendon", "achilles", "patellar", "tendinitis", "tendinopathy", "heel")),
    ("joint_cartilage", ("meniscus", "cartilage", "joint", "capsular", "patella", "kneecap", "hip",
                         "knee")),
    ("bone_fracture", ("fracture", "broken", "crack", "stress", "bone", "splinter", "fissure", "toe",
                       "shin")),
    ("contusion_bruise", ("bruise", "contusion", "knock", "impact", "dead leg")),
    ("spine_back", ("back", "spine", "lumbar", "cervical", "disc", "vertebra")),
    ("surgery_postop", ("surgery", "arthroscopy", "operation", "post")),
    ("illness_infection", ("flu", "virus", "infection", "covid", "corona", "pneumonia", "ill", "fever",
                           "influenza")),
    ("other_medical", ("heart", "lung", "kidney", "cancer", "tumor", "blood", "stroke", "depression",
                       "appendectomy", "eye", "head")),
)

# Group of a null reason or of a reason no rule matches.
UNKNOWN_GROUP = "unknown"

# Every group, in rule order, then the fallback.
INJURY_GROUPS: tuple[str, ...] = tuple(g for g, _ in INJURY_RULES) + (UNKNOWN_GROUP,)

# Per-group days columns of the feature table.
DAYS_COLUMNS: tuple[str, ...] = tuple(f"days_missed_{g}" for g in INJURY_GROUPS)


def classify_normalized(normalized: Column, rules=INJURY_RULES) -> Column:
    """Group of an already normalized reason: one CASE WHEN chain of substring tests."""
    expr = None
    for group, keywords in rules:
        test = None
        for word in keywords:
            hit = normalized.contains(word)
            test = hit if test is None else (test | hit)
        expr = F.when(test, group) if expr is None else expr.when(test, group)
    return F.coalesce(expr, F.lit(UNKNOWN_GROUP))


def classify_injury(reason: Column, rules=INJURY_RULES) -> Column:
    """Group of a raw injury reason (normalized first).

    The normalized text is referenced by every keyword test; on large inputs
    prefer computing it as its own column and calling ``classify_normalized``.
    """
    return classify_normalized(normalize_text(reason), rules)
