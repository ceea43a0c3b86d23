"""Input table definitions for the corpus jobs."""

from lakelearn.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
TEXTS = InputTable("documents", "doc_id bigint, text string")
LABELS = InputTable("labels", "doc_id bigint, quality int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
