"""Features derived from the titles table: cleaned numeric columns, ASCII-folded names and the label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.functions.labels import label_as_target
from reelcast.functions.numbers import parse_integer, parse_integer_strictly, truncate
from reelcast.functions.romanize import build_romanization_map, romanize
from reelcast.functions.text import differs_from, fold_to_ascii, collapse_spaces
from reelcast.operators.cleaning import Cleaner, clean_column, impute_means
from reelcast.operators.encoding import fit_target_encoding
from reelcast.operators.ordering import add_row_numbers_by_sequence
from reelcast.operators.profiling import collect_non_ascii_chars
from reelcast.sources.catalog import TRAIN, Catalog
from reelcast.sources.tables import store

NAME_COLUMNS = ("primary_title", "original_title")
INTEGER_TEXT_COLUMNS = ("start_year", "end_year", "runtime_minutes")
NUMERIC_COLUMNS = (*INTEGER_TEXT_COLUMNS, "num_votes")

# ASCII folding drops non-Latin letters, while romanizing transliterates them. This can change the "renamed" flag.
FOLD, ROMANIZE = CLEANINGS = ("fold", "romanize")


def numeric_parse_exprs(strict: bool = False) -> dict[str, Column]:
    """Return expressions that parse each numeric column as a double, or null. Votes are truncated to whole numbers.

    With ``strict``, a year or runtime that is neither an integer, ``\\N`` nor null fails the job.
    """
    parse = parse_integer_strictly if strict else parse_integer
    exprs = {
        column: parse(F.col(column)).cast("double") for column in INTEGER_TEXT_COLUMNS
    }
    return exprs | {"num_votes": truncate(F.col("num_votes"))}


def clean_numbers(
    titles: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS, strict: bool = False
) -> DataFrame:
    """Return ``tconst``, ``split`` and the parsed numeric columns, imputing missing values with the split mean."""
    parsed = titles.withColumns(numeric_parse_exprs(strict)).select(
        "tconst", "split", *columns
    )
    return impute_means(parsed, columns, by=["split"])


def fold_names(titles: DataFrame) -> DataFrame:
    """Fold the primary and original names to ASCII."""
    return titles.withColumns(
        {column: fold_to_ascii(F.col(column)) for column in NAME_COLUMNS}
    )


def with_renamed(folded_titles: DataFrame) -> DataFrame:
    """Add the ``renamed`` flag: 1 if the ASCII-folded original name is non-empty and differs from the primary one."""
    return folded_titles.withColumn(
        "renamed", differs_from(F.col("original_title"), F.col("primary_title"))
    )


def romanize_names(titles: DataFrame) -> DataFrame:
    """Convert both names to ASCII, transliterating the non-Latin letters that ASCII folding would drop."""
    romanization_map = build_romanization_map(
        titles.sparkSession, collect_non_ascii_chars(titles, NAME_COLUMNS)
    )
    return titles.withColumns(
        {column: romanize(F.col(column), romanization_map) for column in NAME_COLUMNS}
    )


def apply_name_cleaning(catalog: Catalog, cleaning: str) -> Catalog:
    """Prepare the catalog for building features with the given cleaning mode, one of ``CLEANINGS``."""
    if cleaning not in CLEANINGS:
        raise ValueError(f"names are cleaned by one of {CLEANINGS}, not by {cleaning}")
    return (
        catalog.with_titles(romanize_names(catalog.titles))
        if cleaning == ROMANIZE
        else catalog
    )


def with_row_pos(titles: DataFrame) -> DataFrame:
    """Add ``row_pos``, the zero-based row number within each split, in input order."""
    return add_row_numbers_by_sequence(
        titles, "row_pos", by=["split"], sequence="row_seq"
    )


def impute_years_runtime(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse years and runtimes stored as text, and impute missing values with the split mean."""
    return clean_numbers(Catalog(spark, data_dir).titles, INTEGER_TEXT_COLUMNS, strict)


def impute_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate vote counts and fill the missing ones with the mean of their split's truncated counts."""
    votes = truncate(F.col("num_votes"))
    titles = Catalog(spark, data_dir).titles
    parsed = titles.select(
        "tconst", "split", votes.alias("num_votes"), votes.isNull().alias("was_missing")
    )
    return impute_means(parsed, ["num_votes"], by=["split"])


def fold_titles_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold both names of every title to ASCII for accent-insensitive comparison."""
    return fold_names(Catalog(spark, data_dir).titles).select("tconst", *NAME_COLUMNS)


def romanize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert both names of every title to ASCII, transliterating non-Latin letters instead of dropping them."""
    return romanize_names(Catalog(spark, data_dir).titles).select(
        "tconst", *NAME_COLUMNS
    )


def renamed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the titles whose original name differs from their primary name after ASCII folding."""
    return with_renamed(fold_names(Catalog(spark, data_dir).titles)).select(
        "tconst", "split", "renamed"
    )


def extract_train_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the training labels as 0/1 targets, separately from the features."""
    titles = Catalog(spark, data_dir).titles
    targets = clean_column(
        titles, "label", label_as_target, key="tconst", splits=[TRAIN], name="target"
    )
    return store(targets.drop("split"), output_dir, "train_label")


def tidy_name(name: Column) -> Column:
    """Normalise whitespace in a display name, and replace null with ``(none)``."""
    return F.coalesce(collapse_spaces(name), F.lit("(none)"))


def custom_column_cleaner(
    spark: SparkSession,
    data_dir: str,
    column: str = "original_title",
    splits: Sequence[str] = (TRAIN, "validation"),
    cleaner: Cleaner | None = tidy_name,
) -> DataFrame:
    """Apply a custom cleaner to one column in the given splits; by default, :func:`tidy_name` to ``original_title``."""
    return clean_column(
        Catalog(spark, data_dir).titles,
        column,
        cleaner,
        key="tconst",
        splits=splits,
        name="cleaned",
    )


def target_encode_composite(
    spark: SparkSession,
    data_dir: str,
    category: Sequence[str] = ("start_year", "end_year"),
    target: str = "num_votes",
) -> DataFrame:
    """Target-encode a composite category within each split; by default, the raw start and end years."""
    titles = Catalog(spark, data_dir).titles
    encoding = fit_target_encoding(titles, category, target, by=["split"])
    encoded = encoding.fill_target(
        encoding.encode(titles, "encoded", row_id="tconst"), target, "filled_votes"
    )
    return encoded.select("tconst", "split", "filled_votes", "encoded")
