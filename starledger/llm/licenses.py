"""Find license notices in texts by diagonal voting.

Every run of three words of a text is joined by hash to the same runs of known notices. A
notice that stands in the text puts its runs on one diagonal (word position in the text less
position in the notice); words put in or left out move the rest to a neighbouring diagonal.
Diagonals are counted and neighbouring ones merged, so a notice is found although it was
edited, while single common phrases are not taken for one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN = 3
#: Diagonals at most this far apart are one occurrence.
SLACK = 3
#: The share of a notice's runs that an edited occurrence must have.
LEAST_SHARE = 0.6

#: Phrases that name a license wherever their words stand consecutively.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
#: Opening sentences of common notices, found also in edited form.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license"),
]

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split(text: Column) -> Column:
    """The words of a text in lower case; an empty string stands first or last if a separator does."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, -1)


def _runs(words: Column) -> Column:
    """The hash of every run of words that begins at each position."""
    begins = F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(F.array().cast("array<int>"))
    return F.transform(begins, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(RUN)]))


def _notices(spark: SparkSession) -> DataFrame:
    """One row for each run of each known phrase and notice: a few hundred rows."""
    known = F.array(
        *[
            F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("notice_text"), F.lit(i < len(PHRASES)).alias("exact"))
            for i, (label, text) in enumerate([*PHRASES, *NOTICES])
        ]
    )
    words = spark.range(1).select(F.inline(known)).withColumn("notice_words", _split(F.col("notice_text")))
    runs = words.select("*", F.posexplode(_runs(F.col("notice_words"))).alias("place", "run"))
    return runs.select(
        "run", "notice", "label", "exact", "place",
        F.slice("notice_words", F.col("place") + 1, RUN).alias("run_words"), (F.size("notice_words") - RUN + 1).alias("runs"),
    )


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The license notices of every document, one row per different pair of ``key`` and text.

    Returns ``key``, ``n_words``, ``n_base`` (places where a phrase of ``PHRASES`` stands
    word for word), ``first_word`` and ``last_word`` (the smallest and largest word position
    where one starts, or null), ``base_labels``, ``labels`` (also those of edited notices;
    both distinct, sorted and joined by commas) and ``score`` (the largest share of a phrase
    or notice that was found, from 0 to 1). Words are runs of ASCII letters, digits and any
    character outside ASCII. A null text counts as empty.
    """
    words = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), _split(F.col(text)).alias("words"))
    lead, tail = (F.when(F.element_at("words", at) == "", 1).otherwise(0) for at in (1, -1))
    counted = words.select("*", lead.alias("lead"), F.greatest(F.size("words") - lead - tail, F.lit(0)).cast("long").alias("n_words"))
    # a first entry without a hash keeps documents in which nothing is found
    runs = counted.select("*", F.posexplode(F.concat(F.array(F.lit(None).cast("long")), _runs(F.col("words")))).alias("at", "run"))
    hits = runs.join(F.broadcast(_notices(docs.sparkSession)), "run", "left").filter(
        (F.col("at") == 0) | (F.slice("words", F.when(F.col("at") > 0, F.col("at")).otherwise(1), RUN) == F.col("run_words"))
    )
    document = ["key", "text_hash", "n_words"]
    diagonal = (F.col("at") - 1 - F.col("place") - F.col("lead")).alias("diagonal")
    votes = hits.groupBy(*document, "notice", "label", "exact", "runs", diagonal).agg(F.collect_set("place").alias("places"))
    return _summarise(_merged(votes, document), document).withColumnRenamed("key", key).drop("text_hash")


def _merged(votes: DataFrame, document: list[str]) -> DataFrame:
    """Occurrences with the share of the notice they hold: exact phrases by diagonal, notices over neighbouring ones."""
    notice = [*document, "notice", "label", "exact", "runs"]
    in_order = Window.partitionBy(*notice).orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > SLACK)
    numbered = votes.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("occurrence", F.sum("apart").over(in_order))
    joined = numbered.groupBy(*notice, "occurrence").agg(
        F.min("diagonal").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found")
    )
    return joined.withColumn("share", F.col("found") / F.col("runs"))


def _summarise(found: DataFrame, document: list[str]) -> DataFrame:
    whole = F.col("exact") & (F.col("share") == 1)
    listed = lambda names: F.array_join(F.array_sort(names), ",")
    return found.groupBy(*document).agg(
        F.count_if(whole).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
        listed(F.collect_set(F.when(whole, F.col("label")))).alias("base_labels"),
        listed(F.collect_set(F.when(whole | ~F.col("exact") & (F.col("share") >= LEAST_SHARE), F.col("label")))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
