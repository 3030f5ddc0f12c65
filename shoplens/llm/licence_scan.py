"""Licence scan by canonical digests.

A text is brought to canonical form (case, punctuation, copyright lines and equivalent
spellings do not matter), hashed and joined with the digests of known licence texts.
Each document's whole text is looked up, and so is each of its lines, since short notices
stand on a line of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: Spellings that mean the same, after case and punctuation are gone.
SPELLINGS = {r"licence": "license", r"\blicensed\b": "license", r"\breleased\b": "license", r"\bnon commercial\b": "noncommercial",
             r"\bsub license\b": "sublicense", r"\bv(?=\d)": "version ", r"\bcopyright (owners?|holder)\b": "copyright holders",
             r"\bgnu gpl\b": "gnu general public license", r"\bhttps\b": "http",
             r" ?\b(51 franklin st|59 temple place|675 mass ave)[^\n]{0,50} usa\b": ""}


def canonical_lines(text: Column) -> Column:
    """Canonical form of each line; copyright lines and empty ones are left out."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, "©|\\(c\\)|\\(C\\)", " copyright ")), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, common in SPELLINGS.items():
        plain = F.regexp_replace(plain, spelling, common)
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    notice = r"^(copyright )+(\d{4}|year|yyyy|19yy|by|the|all)\b|^copyright$|^all rights reserved$"
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(notice))


def _whole(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences of each document.

    `docs` has a unique doc_id and text, `licences` license_id and text.  Returns doc_id,
    licences (sorted, distinct; empty if none) and whole_text, whether the entire text is
    a known licence.  Null, empty and copyright-only texts have no licence.
    """
    known = (licences.select("license_id", _whole(canonical_lines(F.col("text"))).alias("digest"))
             .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())
    lines = docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(_whole(F.col("lines")).alias("digest"), F.lit(True).alias("whole"))
    parts = F.transform("lines", lambda x: F.struct(F.sha2(x, 256).alias("digest"), F.lit(False).alias("whole")))
    found = (lines.select("doc_id", F.explode(F.concat(F.array(whole), parts)).alias("unit")).select("doc_id", "unit.*")
             .join(known, "digest").groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("license_id")).alias("licences"), F.max("whole").alias("whole_text")))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"))
