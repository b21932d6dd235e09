"""Finds licence notices in documents through a positional index of rare words.

Every licence phrase is known by its words and their positions. Which of its
words are rarest is counted over the whole corpus; only those are looked up in
a document. Each place of a rare word says where the phrase would begin, and
beginnings on which the phrase's two rarest words agree are candidates. There
the mandatory words are compared one by one. All of it runs as array functions
within a row: nothing but word counts is shuffled.

Longer licence texts are known by a few mandatory phrases and their places in
the text. They are found where all these phrases put the text's beginning at
about the same word, so names, numbering and small edits in between do not matter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.llm.common import staged, table

#: Phrases whose places are counted, with the label each stands for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further phrases that give a label.
MORE_PHRASES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd 2 clause license": "bsd-2",
    "bsd 3 clause license": "bsd-3",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by 4 0": "cc-by",
}
_BSD = ("redistribution and use in source and binary forms", "redistributions of source code must retain", 21)
_ENDORSE = "to endorse or promote products derived from this software"
_ADVERTISE = "all advertising materials mentioning features or use of this software"
_GPL = "gnu general public license as published by the free software foundation"
#: Longer texts that give a label: the label, mandatory phrases with their places
#: in the text, and phrases that must not follow, as they make it another licence.
LICENCE_TEXTS = [
    ("mit", {"permission is hereby granted free of charge": 0, "to deal in the software without restriction": 23}, []),
    ("bsd-2", {_BSD[0]: 0, _BSD[1]: _BSD[2]}, [_ENDORSE, _ADVERTISE]),
    ("bsd-3", {_BSD[0]: 0, _BSD[1]: _BSD[2], _ENDORSE: 91}, [_ADVERTISE]),
    ("bsd-4", {_BSD[0]: 0, _BSD[1]: _BSD[2], _ADVERTISE: 71}, []),
    ("isc", {"permission to use copy modify and or distribute this software": 0, "with or without fee is hereby granted": 13}, []),
    ("gpl-3", {_GPL: 0, "version 3 of the license": 12}, []),
    ("gpl-2", {_GPL: 0, "version 2 of the license": 12}, []),
    ("cc-by", {"creative commons attribution 4 0 international": 0}, []),
    ("cc-by-sa", {"creative commons attribution sharealike": 0}, []),
    ("cc-by-nc", {"creative commons attribution noncommercial": 0}, []),
    ("cc-by-nd", {"creative commons attribution noderivatives": 0}, []),
]
#: Words by which the places of a text's mandatory phrases may be off.
TEXT_SLACK = 20
#: Words after a text's beginning in which a phrase makes it another licence.
TEXT_WORDS = 200

#: Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
WORDS = (r"filter(split(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
         r"'[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), w -> w <> '')")


def _words_array(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{word}'" for word in words) + ")"


def licence_words(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, n_words, found): every place of a vocabulary word in a document, in order.

    found holds structs of the position `at` and the word.
    """
    words = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
                        ).withColumn("words", F.expr(WORDS)).drop("text")
    places = (f"filter(transform(words, (w, i) -> if(w in ({', '.join(map(repr, vocabulary))}), "
              "named_struct('at', i, 'word', w), null)), x -> x is not null)")
    return words.select(id_col, F.size("words").cast("bigint").alias("n_words"), F.expr(places).alias("found"))


def _starts(phrase: str, rarity: dict[str, float]) -> str:
    """SQL array of the word positions at which a phrase stands in `found`."""
    words = phrase.split()
    rare = sorted(set(range(len(words))), key=lambda i: (-rarity[words[i]], i))[:2]
    begins = [f"transform(filter(found, x -> x.word = '{words[i]}'), x -> x.at - {i})" for i in rare]
    candidates = begins[0] if len(begins) == 1 else f"array_intersect({begins[0]}, {begins[1]})"
    near = f"filter(found, x -> x.at >= s and x.at < s + {len(words)})"
    return f"filter({candidates}, s -> transform({near}, x -> x.word) = {_words_array(words)})"


def _text_starts(phrases: dict[str, int], others: list[str], rarity: dict[str, float]) -> str:
    """SQL array of the word positions at which a licence text begins, by its first phrase."""
    first, *more = phrases
    rules = [f"exists({_starts(phrase, rarity)}, c -> abs(c - b - {phrases[phrase]}) <= {TEXT_SLACK})" for phrase in more]
    rules += [f"not exists({_starts(phrase, rarity)}, c -> c between b and b + {TEXT_WORDS})" for phrase in others]
    return f"filter({_starts(first, rarity)}, b -> {' and '.join(rules) or 'true'})"


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, notices, score) of every document.

    notices has, for each phrase found, the phrase, its label and all word
    positions, from 0, at which its words stand one after the other. A longer
    licence text is listed with its first mandatory phrase. score is the rarity
    (summed inverse document frequency) of the rarest phrase found, as a share
    of the rarest short phrase of the index and at most 1; 0 if none is found. Null and
    empty texts have no words and no notices. Rows are kept as they are, also
    those that repeat an id or have none.
    """
    phrases = BASE_PHRASES | MORE_PHRASES
    parts = [part for _, mandatory, others in LICENCE_TEXTS for part in [*mandatory, *others]]
    vocabulary = sorted({word for phrase in [*phrases, *parts] for word in phrase.split()})
    found = staged(licence_words(docs, vocabulary, id_col, text_col), "licence-words")
    counts = dict(found.select(F.explode(F.array_distinct("found.word")).alias("word"))
                  .groupBy("word").count().collect())
    total = found.count()
    rarity = {word: math.log(1 + (total + 1) / (counts.get(word, 0) + 1)) for word in vocabulary}
    weight = {phrase: sum(rarity[word] for word in phrase.split()) for phrase in phrases}
    index = [(phrase, label, weight[phrase], _starts(phrase, rarity)) for phrase, label in phrases.items()]
    index += [(next(iter(mandatory)), label, sum(rarity[word] for part in mandatory for word in part.split()),
               _text_starts(mandatory, others, rarity)) for label, mandatory, others in LICENCE_TEXTS]
    notices = F.filter(F.array(*[
        F.struct(F.lit(phrase).alias("phrase"), F.lit(label).alias("label"),
                 F.lit(min(1.0, rare / max(weight.values()))).alias("weight"),
                 F.expr(starts).alias("starts")) for phrase, label, rare, starts in index]),
        lambda notice: F.size(notice["starts"]) > 0)
    return found.select(id_col, "n_words", notices.alias("notices")).withColumn(
        "score", F.coalesce(F.array_max("notices.weight"), F.lit(0.0)))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document of the data folder: places of the base phrases, and labels."""
    notices = license_notices(table(spark, data_dir, "documents"))
    base = F.filter("notices", lambda notice: notice["phrase"].isin(list(BASE_PHRASES)))
    starts = notices.withColumn("base", base).withColumn("starts", F.flatten("base.starts"))

    def labels(column: str) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(f"{column}.label")))

    return starts.select("doc_id", "n_words", F.size("starts").cast("bigint").alias("n_base"),
                         F.array_min("starts").cast("bigint").alias("first_word"),
                         F.array_max("starts").cast("bigint").alias("last_word"),
                         labels("base").alias("base_labels"), labels("notices").alias("labels"), "score")
