"""Remove boilerplate lines that recur across documents, by a tree of line templates.

A line's place in the tree has a fixed depth: its number of words, then its leading words;
words with digits count as variable fields. Lines in one leaf may differ in other fields
too. A line's words are ranked by how many documents of the leaf have them at their
position; the first of them, a set share of the line and one more than the leading words
at least, form its template, and the others are variable fields. Ranks do not depend on the size of the corpus: the value of a field
comes after the words around it, however often it occurs. A line with too few words that
enough documents have belongs to the template of its own words. A template that occurs in
enough documents is boilerplate: it stays in the document with the smallest id and goes
from all others.

A line with fewer words than the tree is deep has only leading words. It has no variable
fields, digits included, so short numbers are not taken for one another.

All counts are sums over keys, and a document has each template at most once in them, so
a line that a third of all documents share burdens no task.

Defined cases: a null text has no lines and stays null; lines without a word stay; rows
that share an id are treated as one document; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.words import Words, chunks, mix
from ledgerspark.plans.workspace import stored

DEPTH = 3
LEAST_DOCUMENTS = 5
LEAST_FIXED = 0.7
LINES = "id long, leaf long, template long, words int, fields array<short>"

_VARIABLE = np.uint64(0x2545F4914F6CDD1D)
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1


class Lines:
    """The lines with words of a chunk of texts: first and end word, text, number in the text, leaf and template."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        text = words.text_of
        breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
        line = breaks[words.start]
        new = np.ones(len(line), bool)
        new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
        self.begin = np.flatnonzero(new)
        self.end = np.append(self.begin[1:], len(line)) if len(line) else self.begin
        self.text = text[self.begin]
        self.number = line[self.begin] - breaks[words.bounds[self.text]]
        digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
        size = self.end - self.begin
        variable = (digits[words.end] > digits[words.start]) & np.repeat(size >= DEPTH, size)
        self.fields = np.where(variable, _VARIABLE, words.hash)
        self.template = words.spans(self.begin, self.end, self.fields)
        lead = words.spans(self.begin, np.minimum(self.begin + DEPTH, self.end), self.fields)
        self.leaf = mix(lead + size.astype(np.uint64))


def _templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each template once for each document, with a short hash of every field."""
    for batch in batches:
        for part in chunks(batch):
            lines = Lines(part.column("text"))
            _, rows = np.unique(mix(lines.template + lines.text.astype(np.uint64) * _VARIABLE), return_index=True)
            fields = pa.ListArray.from_arrays(pa.array(np.append(lines.begin, len(lines.fields)).astype(np.int32)), pa.array(lines.fields.astype(np.uint16).view(np.int16)))
            yield pa.RecordBatch.from_arrays(
                [part.column("id").take(pa.array(lines.text[rows])), pa.array(lines.leaf[rows].view(np.int64)), pa.array(lines.template[rows].view(np.int64)),
                 pa.array((lines.end - lines.begin)[rows].astype(np.int32)), fields.take(pa.array(rows))],
                names=["id", "leaf", "template", "words", "fields"],
            )


def _rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their boilerplate; a template that stays does so once."""
    for batch in batches:
        for part in chunks(batch):
            lines = Lines(part.column("text"))
            bounds = np.searchsorted(lines.text, np.arange(part.num_rows + 1))
            texts, counts, removed = [], [], []
            for i, (text, drop) in enumerate(zip(part.column("text").to_pylist(), part.column("drop").to_pylist(), strict=True)):
                own = slice(bounds[i], bounds[i + 1])
                gone = set()
                if drop:
                    stays = {x["template"]: x["stays"] for x in drop}
                    for number, template in zip(lines.number[own].tolist(), lines.template[own].view(np.int64).tolist(), strict=True):
                        if template in stays:
                            if not stays[template]:
                                gone.add(number)
                            stays[template] = False
                texts.append("\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone) if gone else text)
                counts.append(own.stop - own.start)
                removed.append(len(gone))
            yield pa.RecordBatch.from_arrays(
                [part.column("document"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                names=["document", "text", "n_lines", "n_removed"],
            )


def recurring_templates(lines: DataFrame, least_documents: int, least_fixed: float) -> DataFrame:
    """(id, template, stays) of the boilerplate in each document."""
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), (F.min("template") != F.max("template")).alias("varied"))
    # Stored first, so that the planner knows its size before it decides whether the lines must move.
    open_leaves = stored(leaves.filter(F.col("varied") & (F.col("n") >= least_documents)).select("leaf"), "leaves")
    varied = lines.join(open_leaves, "leaf", "left_semi")
    distinct = varied.groupBy("leaf", "template").agg(F.count("*").alias("documents"), F.first("words").alias("words"), F.first("fields").alias("fields"))
    fields = distinct.select("leaf", "template", "documents", "words", F.posexplode("fields").alias("at", "field"))
    common = fields.groupBy("leaf", "at", "field").agg(F.sum("documents").alias("n")).filter(F.col("n") >= least_documents)
    rank = F.row_number().over(Window.partitionBy("leaf", "template").orderBy(F.desc("n"), "at"))
    needed = F.greatest(F.ceil(least_fixed * F.col("words") - 1e-9), F.least("words", F.lit(DEPTH + 1)))
    fixed = fields.join(common, ["leaf", "at", "field"]).withColumn("rank", rank).filter(F.col("rank") <= needed)
    fixed = fixed.groupBy("leaf", "template").agg(F.count("*").alias("fixed"), F.first("words").alias("words"), F.expr("bit_xor(xxhash64(at, field))").alias("shape"))
    general = fixed.filter(F.col("fixed") == needed).select("template", F.xxhash64("leaf", "shape", "fixed").alias("general"))
    named = stored(lines.select("id", "template").join(general, "template", "left").withColumn("general", F.coalesce("general", "template")), "templates")
    often = named.distinct().groupBy("general", "id").agg(F.lit(1).alias("one")).groupBy("general").agg(F.count("*").alias("n"), F.min("id").alias("keeper"))
    often = often.filter(F.col("n") >= least_documents).drop("n")
    return named.join(often, "general").select("id", "template", F.col("id").eqNullSafe(F.col("keeper")).alias("stays"))


def drop_recurring_lines(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_fixed: float = LEAST_FIXED, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document with its text cleaned: (document, text, n_lines, n_removed).

    document: a struct of all the row's columns as they were; n_lines: its lines with a word.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    lines = stored(rows.select("id", "text").mapInArrow(_templates, LINES), "lines")
    drop = recurring_templates(lines, least_documents, least_fixed)
    drop = drop.groupBy(F.col("id").alias("of")).agg(F.collect_set(F.struct("template", "stays")).alias("drop"))
    joined = rows.join(drop, rows["id"].eqNullSafe(drop["of"]), "left").select("document", "text", "drop")
    return joined.mapInArrow(_rewrite, f"document {rows.schema['document'].dataType.simpleString()}, text string, n_lines long, n_removed long")
