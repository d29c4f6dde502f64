"""Mine templates such as ``job <*> moved to queue <*>`` from log messages.

The method follows frequent-word clustering (Vaarandi, IPOM 2003): a template's constant words occur
at the same position in many lines, while its parameters don't. It relies only on counts, so it
avoids pairwise message comparisons.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.operators.hot_keys import look_up, with_group_aggregates
from pulseloom.runtime import materialize
from pulseloom.schemas import LINE_KEY

PARAMETER = "<*>"
UNREADABLE_TEMPLATE = "<unreadable>"
NO_MESSAGE_TEMPLATE = "<no-message>"

RARE_SHARE = 0.25
MIN_VARIANTS = 3


def assign_templates(
    events: DataFrame, rare_share: float = RARE_SHARE, min_variants: int = MIN_VARIANTS
) -> DataFrame:
    """Assign each line a template, along with that template's line count and first timestamp.

    A word is a parameter if it contains a digit, or if its support is below ``rare_share`` times
    the median word support in its message. Rare words are only masked when doing so merges at least
    ``min_variants`` distinct normalized messages, so a one-off message keeps its own template.
    """
    lines = materialize(
        events.select(
            *LINE_KEY, "container_id", "ts", _normalize_message().alias("shape")
        )
    )
    shapes = materialize(
        lines.groupBy("shape").agg(
            F.count("*").alias("n"), F.min("ts").alias("first_ts")
        )
    )
    cluster_aggs = {
        "n_variants": (F.sum, F.lit(1)),
        "family_n": (F.sum, "n"),
        "family_ts": (F.min, "first_ts"),
    }
    clusters = with_group_aggregates(
        _mask_rare_words(shapes, rare_share), ["skeleton"], cluster_aggs, ["shape"]
    )

    def choose_column(cluster_col: str, shape_col: str) -> Column:
        return F.when(
            F.col("n_variants") >= min_variants, F.col(cluster_col)
        ).otherwise(F.col(shape_col))

    templates = clusters.select(
        "shape",
        choose_column("skeleton", "shape").alias("template"),
        choose_column("family_n", "n").alias("template_lines"),
        choose_column("family_ts", "first_ts").alias("template_first_ts"),
    )
    return look_up(lines, templates, ["shape"], spread_by=LINE_KEY).select(
        *LINE_KEY,
        "container_id",
        "ts",
        F.xxhash64("template").alias("template_id"),
        "template",
        "template_lines",
        "template_first_ts",
    )


def _normalize_message() -> Column:
    """Normalize whitespace, mask words containing digits and collapse repeated placeholders.

    Collapsing lets stack traces and other lists share a template regardless of their length.
    """
    trimmed = F.trim(F.regexp_replace("message", r"\s+", " "))
    masked = F.regexp_replace(trimmed, r"(?<![^ ])[^ \d]*+\d[^ ]*+", PARAMETER)
    collapsed = F.regexp_replace(
        masked, r"<\*>((?: [^ ]++)?? <\*>)\1{2,}+", f"{PARAMETER}$1 ..."
    )
    return F.when(~F.col("parse_ok"), UNREADABLE_TEMPLATE).otherwise(
        F.coalesce(collapsed, F.lit(NO_MESSAGE_TEMPLATE))
    )


def _mask_rare_words(shapes: DataFrame, rare_share: float) -> DataFrame:
    """Add ``skeleton``: the normalized message (``shape``) with its rare words masked.

    A word's support is the number of lines with the same word count that contain it at the same position.
    """
    tokenized = shapes.withColumns(
        {"shape_id": F.unhex(F.sha2("shape", 256)), "words": F.split("shape", " ")}
    )
    words = tokenized.select(
        "shape_id",
        "n",
        F.size("words").alias("length"),
        F.posexplode("words").alias("place", "word"),
    )
    word_support = with_group_aggregates(
        words, ["length", "place", "word"], {"support": (F.sum, "n")}, ["shape_id"]
    )
    support_by_shape = word_support.groupBy("shape_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "word", "support"))).alias(
            "rated"
        ),
        F.median(F.when(F.col("word") != PARAMETER, F.col("support"))).alias("typical"),
    )
    masked = F.transform(
        "rated",
        lambda item: F.when(
            item.support < rare_share * F.col("typical"), PARAMETER
        ).otherwise(item.word),
    )
    masked_shapes = support_by_shape.select(
        "shape_id", F.array_join(masked, " ").alias("skeleton")
    )
    return materialize(
        tokenized.join(masked_shapes, "shape_id").select(*shapes.columns, "skeleton")
    )
