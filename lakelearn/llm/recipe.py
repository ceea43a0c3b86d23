"""Training corpus configuration: domains, mixing weights, quality threshold and sequence format."""

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, lit, when

# Sources for each curated domain. All other sources map to the "web" domain.
CURATED_SOURCES = {
    "books": ["src1", "src2", "src3"],
    "news": ["src4", "src5", "src6", "src7"],
    "forums": ["src8", "src9", "src10", "src11"],
}
MIX_WEIGHTS = {
    "domain": {"web": 9, "books": 4, "news": 4, "forums": 3},
    "lang": {"en": 4},
    "source": {"src0": 4},
}

MIN_QUALITY = 0.3

SEQUENCE_TOKENS = 1024
SEPARATOR_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to evaluate the quality model."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def with_domain(documents: DataFrame) -> DataFrame:
    """Add a ``domain`` column and select only the columns needed for mixing."""
    return documents.select(
        "doc_id",
        "text",
        "lang",
        "source",
        _source_to_domain(col("source")).alias("domain"),
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _source_to_domain(source: Column) -> Column:
    return coalesce(
        *(
            when(source.isin(names), domain)
            for domain, names in CURATED_SOURCES.items()
        ),
        lit("web")
    )
