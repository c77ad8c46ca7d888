"""Replace spelling variants in documents with their root forms.

The vocabulary can be arbitrarily large, so it is joined against the words in each text. Each row then carries only
the variant mappings that its text needs.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarncast.llm.columns import lower_ascii
from tarncast.llm.spelling import LATIN_LETTERS
from tarncast.operators.skew import BROADCAST_BYTES, SkewAwareLookup


def normalize_spelling(
    docs: DataFrame,
    variants: DataFrame,
    letters: str = LATIN_LETTERS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Replace each whole-word spelling variant in `text` with its root form.

    `variants` maps each `word` to a `root`, as returned by `group_variants`. That function can mistake rare valid
    words for variants, so filter those out first. Replacements preserve initial capitals and all caps (ASCII only).
    Other columns, null and empty texts, and duplicate rows are preserved. Runtime is linear in the text length.
    """
    root_lookup = variants.filter(F.col("root") != F.col("word")).select("word", "root")
    # Hash collisions are harmless: colliding texts just receive each other's variant mappings as well.
    join_key = F.xxhash64("text").alias("key")
    distinct_words = F.array_distinct(
        F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[{letters}]+"), 0)
    )
    doc_words = docs.select(join_key, F.explode(distinct_words).alias("word"))
    matched = SkewAwareLookup(
        root_lookup, "word", broadcast_bytes=broadcast_bytes
    ).attach(doc_words)
    mappings_by_text = matched.groupBy("key").agg(
        F.collect_set(F.array("word", "root")).alias("roots")
    )
    keyed = docs.select(join_key, F.struct("*").alias("row"))
    keyed = SkewAwareLookup(
        mappings_by_text, "key", broadcast_bytes=broadcast_bytes
    ).attach(keyed, "left")

    @F.arrow_udf("string")
    def rewrite(separators: pa.Array, words: pa.Array, mappings: pa.Array) -> pa.Array:
        rows = zip(separators.to_pylist(), words.to_pylist(), mappings.to_pylist())
        return pa.array(
            [_replace_variants(*row) if row[-1] else None for row in rows], pa.string()
        )

    text = F.when(F.isnotnull("roots"), F.make_valid_utf8("row.text"))
    word_pattern = F.lit(f"(?i)[{letters}]+")
    rewritten = rewrite(
        F.split(text, word_pattern),
        F.regexp_extract_all(text, word_pattern, 0),
        "roots",
    )
    return keyed.select(
        F.col("row").withField("text", F.coalesce(rewritten, "row.text")).alias("row")
    ).select("row.*")


def _replace_variants(
    separators: list[str], words: list[str], mappings: list[list[str]]
) -> str:
    root_by_word = {word.encode(): root.encode() for word, root in mappings}

    # Use bytes because, unlike str, their case conversions affect only ASCII letters.
    def replace_word(word: bytes) -> bytes:
        if (root := root_by_word.get(word.lower())) is None:
            return word
        return (
            root.upper()
            if word.isupper()
            else root.capitalize() if word[:1].isupper() else root
        )

    return separators[0] + "".join(
        replace_word(word.encode()).decode() + sep
        for word, sep in zip(words, separators[1:])
    )
