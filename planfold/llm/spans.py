"""Spans of pattern matches in texts, in DataFrame expressions alone."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planfold.functions.columns import ColumnOrName, as_column


def locate_matches(texts: DataFrame, context_chars: int = 0) -> DataFrame:
    """A row for every match of `pattern` in `text`, for rows that `key` and `kind` tell apart.

    Returns `key`, `kind`, `value`, `start` and `end` in code points, and the `context_chars`
    characters `before` and `after`, as far as the next match. Positions are running sums over the
    matches and the gaps between them, so that a text of many matches still takes linear time.
    """
    found = texts.withColumn("value", F.regexp_extract_all("text", F.col("pattern"), 0))
    found = found.withColumn(
        "gaps", F.when(F.size("value") > 0, F.split("text", F.col("pattern")))
    )
    in_order = F.arrays_zip(
        "value",
        F.slice("gaps", 1, F.size("value")).alias("before"),
        F.slice("gaps", 2, F.size("value")).alias("after"),
    )
    matches = found.select("key", "kind", F.posexplode(in_order)).select(
        "key",
        "kind",
        "pos",
        "col.value",
        (F.length("col.before") + F.length("col.value")).alias("advance"),
        F.right("col.before", F.lit(context_chars)).alias("before"),
        F.left("col.after", F.lit(context_chars)).alias("after"),
    )
    end = (
        F.sum("advance")
        .over(Window.partitionBy("key", "kind").orderBy("pos"))
        .cast("int")
    )
    located = matches.distinct().withColumns(
        {"start": end - F.length("value"), "end": end}
    )
    return located.drop("pos", "advance")


def replace_spans(text: ColumnOrName, spans: Column) -> Column:
    """Put each span's `replacement` in its place.

    `spans` are ordered by `start`, and `covered_to` is the furthest `end` of the earlier ones.
    A span that begins inside an earlier one only extends what is cut.
    """
    text = as_column(text)

    def up_to_and_with(span: Column) -> Column:
        gap = text.substr(span["covered_to"] + 1, span["start"] - span["covered_to"])
        return F.when(
            span["start"] >= span["covered_to"], F.concat(gap, span["replacement"])
        )

    rest = F.substr(text, F.coalesce(F.array_max(spans["end"]), F.lit(0)) + 1)
    return F.concat(F.array_join(F.transform(spans, up_to_and_with), ""), rest)


def span_summary(spans: Column, base_kinds: Collection[str]) -> list[Column]:
    """`n_<kind>` for each base kind, `base_sha256` over their listing, and the listing `spans`.

    A listing is kind:start:end for each span, joined by commas.
    """

    def of_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def listing(chosen: Column) -> Column:
        entries = F.transform(
            chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return [
        *(
            F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(listing(of_kinds(*base_kinds)), 256).alias("base_sha256"),
        listing(spans).alias("spans"),
    ]
