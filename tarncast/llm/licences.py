"""Licence scanning with a positional inverted index of rare words, using only built-in Spark functions.

The index maps each template word to its (template, offset) postings. Each document probes it with only its
highest-IDF template words. Subtracting a posting's offset from the word's position gives a candidate start, and the
template is verified wherever two postings agree on a start. The index depends only on the templates and is embedded
in the query plan as a literal, so documents are never shuffled.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarncast.llm.columns import lower_ascii
from tarncast.llm.licence_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template

# Matches runs of digits, lower-case letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_TEMPLATE_SCHEMA = "label: string, is_name: boolean, words: array<string>, shares: array<double>, phrases: array<string>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    n_probes: int = 8,
    slack: int = 12,
    min_score: float = 0.6,
) -> DataFrame:
    """Scan (doc_id, text) rows for licences, returning `doc_id`, `n_words` and `matches` sorted by `start`.

    Each match has a zero-based word offset `start`, a `label`, `is_name` and a `score`: the IDF-weighted fraction of
    template words found within `slack` words of their expected position. Names allow no slack, and every occurrence
    is reported. A notice with inserted words may match at two start offsets.

    Each document probes the index with its `n_probes` rarest template words, plus the two rarest words of one key
    phrase per template so that a long licence cannot mask a short one. Null text is treated as empty. IDs are passed
    through unchanged, duplicate rows each count towards the IDF, and IDF ties are broken by word sort order.
    Each text is tokenised in full, which takes about ten times its size in memory.
    """
    words = F.regexp_extract_all(
        lower_ascii(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    tokens_df = docs.select("doc_id", words.alias("words"))
    idf = _compute_idf(
        tokens_df,
        sorted({word for template in templates for word in _tokenize(template.text)}),
    )
    ranked_words = sorted(idf, key=idf.get, reverse=True)
    anchors = [_select_anchors(template, ranked_words) for template in templates]

    matched_words = F.array_intersect(
        _string_array_literal(ranked_words),
        F.array_intersect("words", _string_array_literal(ranked_words)),
    )
    tokens_df = tokens_df.withColumn("held", matched_words)
    probes = F.array_union(
        F.slice("held", 1, n_probes),
        F.array_intersect("held", _string_array_literal(sum(anchors, []))),
    )
    has_anchor = F.arrays_overlap(
        "held", _string_array_literal([rarest for rarest, *_ in anchors])
    )
    tokens_df = tokens_df.withColumn("probes", F.when(has_anchor, probes))
    votes = _candidate_starts(
        ranked_words, _build_postings(templates, ranked_words, anchors)
    )
    tokens_df = tokens_df.withColumn(
        "votes", F.when(F.col("probes").isNotNull(), votes).otherwise(F.array())
    )

    candidates = F.array_distinct(
        F.filter("votes", lambda vote, i: vote == F.get("votes", i + 1))
    )
    template_array = _nested_literal(
        [_serialize_template(template, idf) for template in templates],
        f"array<struct<{_TEMPLATE_SCHEMA}>>",
    )
    n = len(templates)
    scored = F.transform(
        candidates,
        lambda vote: _match_template(
            template_array[F.pmod(vote, n).cast("int")], F.floor(vote / n), slack
        ),
    )
    matches = F.filter(scored, lambda match: match["score"] >= min_score)
    return tokens_df.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        matches.alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _compute_idf(tokens_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute the IDF of each vocabulary word, using the empty string as a sentinel to count all documents."""
    matched_word = F.explode(
        F.array_append(
            F.array_intersect("words", _string_array_literal(vocabulary)), ""
        )
    )
    counts = dict(
        tokens_df.select(matched_word.alias("word")).groupBy("word").count().collect()
    )
    return {
        word: math.log(1 + (counts.get("", 0) + 1) / max(counts.get(word, 0), 1))
        for word in vocabulary
    }


def _tokenize_key_phrases(template: Template) -> list[list[str]]:
    phrases = [_tokenize(phrase) for phrase in template.key_phrases or (template.text,)]
    if not all(
        phrase and _join_and_pad(phrase) in _join_and_pad(_tokenize(template.text))
        for phrase in phrases
    ):
        raise ValueError(
            f"each key phrase of {template.label} must be words of its text"
        )
    return phrases


def _select_anchors(template: Template, ranked_words: list[str]) -> list[str]:
    """Return the two rarest words of the rarest key phrase. Every match contains them at the same relative offset."""
    ranks = min(
        sorted(map(ranked_words.index, phrase))[:2]
        for phrase in _tokenize_key_phrases(template)
    )
    return [ranked_words[rank] for rank in ranks]


def _build_postings(
    templates: Sequence[Template], ranked_words: list[str], anchors: list[list[str]]
) -> list[list[list[int]]]:
    """Build each word's [template ID, offset] postings. Single-word anchors are posted twice to reach two votes."""
    postings = {word: [] for word in ranked_words}
    for template_id, template in enumerate(templates):
        for offset, word in enumerate(_tokenize(template.text)):
            postings[word] += [[template_id, offset]] * (
                2 if anchors[template_id] == [word] else 1
            )
    return list(postings.values())


def _candidate_starts(
    ranked_words: list[str], postings: list[list[list[int]]]
) -> Column:
    """Return the sorted candidate starts for all probe positions, encoded as `start * n_templates + template_id`."""
    n_templates = 1 + max(template_id for pairs in postings for template_id, _ in pairs)
    index = _nested_literal(
        dict(zip(ranked_words, postings)), "map<string, array<array<long>>>"
    )
    probe_positions = F.transform(
        "words", lambda word, pos: F.when(F.array_contains("probes", word), pos)
    )

    def encode_starts(pos: Column) -> Column:
        return F.transform(
            index[F.get("words", pos)],
            lambda posting: (pos - posting[1]) * n_templates + posting[0],
        )

    return F.sort_array(
        F.flatten(F.transform(F.array_compact(probe_positions), encode_starts))
    )


def _serialize_template(template: Template, idf: dict[str, float]) -> dict:
    words = _tokenize(template.text)
    total_idf = sum(idf[word] for word in words)
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "words": words,
        "shares": [idf[word] / total_idf for word in words],
        "phrases": [
            _join_and_pad(phrase) for phrase in _tokenize_key_phrases(template)
        ],
    }


def _match_template(template: Column, start: Column, slack: int) -> Column:
    """Score a template at `start` and return the match struct. The score is null if any key phrase is missing."""
    effective_slack = F.when(template["is_name"], 0).otherwise(slack)

    def slice_with_slack(pos: Column, length: Column | int) -> Column:
        begin = F.greatest(pos - effective_slack, F.lit(0))
        count = F.greatest(pos + length + effective_slack - begin, F.lit(0))
        return F.slice("words", (begin + 1).cast("int"), count.cast("int"))

    def score_word(word: Column, offset: Column) -> Column:
        return F.when(
            F.array_contains(slice_with_slack(start + offset, 1), word),
            template["shares"][offset],
        ).otherwise(0.0)

    span_text = F.concat(
        F.lit(" "),
        F.array_join(slice_with_slack(start, F.size(template["words"])), " "),
        F.lit(" "),
    )
    has_key_phrases = F.forall(
        template["phrases"], lambda phrase: span_text.contains(phrase)
    )
    score = F.aggregate(
        F.transform(template["words"], score_word),
        F.lit(0.0),
        lambda acc, weight: acc + weight,
    )
    return F.struct(
        F.greatest(start, F.lit(0)).alias("start"),
        template["label"].alias("label"),
        template["is_name"].alias("is_name"),
        F.when(has_key_phrases, F.round(score, 6)).alias("score"),
    )


def _join_and_pad(words: list[str]) -> str:
    return f" {' '.join(words)} "


def _string_array_literal(values: Sequence[str]) -> Column:
    return _nested_literal(values, "array<string>")


def _nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested value of any size as a single JSON literal, which the optimiser parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
