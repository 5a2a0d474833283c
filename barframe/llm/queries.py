"""Corpus operators configured with their production settings, exposed as functions of ``(spark, data_dir)``.

The data directory contains ``documents.parquet`` and ``embeddings.parquet``. Queries write files to a new directory
under ``spark.checkpoint.dir`` and load tokenizers from the directory in the ``TOKENIZER_DIR`` environment variable.
Where a query can be expressed in plain SQL, the constant ``NAME_SQL`` holds a DuckDB reference implementation that the
tests compare it against.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, crc32, length, lit, sha2, size

from barframe.llm.embedding_dedup import find_near_duplicates
from barframe.llm.expressions import WORD_PATTERN, words
from barframe.llm.jaccard import jaccard_join
from barframe.llm.line_dedup import remove_repeated_runs
from barframe.llm.mixing import mix_sources
from barframe.llm.quality import BASE_COLUMNS, apply_quality_rules
from barframe.llm.scoring import score_documents, train_window_model
from barframe.llm.segmentation import encode_pieces
from barframe.llm.sharding import write_shards
from barframe.llm.substrings import remove_repeated_substrings
from barframe.llm.token_files import read_token_files, write_token_files
from barframe.sinks.scratch import new_scratch_path
from barframe.sources.tables import table_path

MIX_SETTINGS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
N_SHARDS = 24
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
PIECE_MODEL = "piece_bpe_32k.model"

_ID_BYTES = 8

_WORDS_SQL = f"regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}')"

# Connected components: label each ``a`` with the smallest id (``first``) reachable via the symmetric ``links (a, b)``.
_COMPONENTS_SQL = """reached (a, first) AS (
    SELECT a, b FROM links UNION SELECT links.a, first FROM links JOIN reached ON links.b = reached.a
), components AS (
    SELECT a, min(first) AS first FROM reached GROUP BY a
)"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with source weights cycling 3, 1, 2 and a budget of 150% of the corpus."""
    mix = mix_sources(read_documents(spark, data_dir), **MIX_SETTINGS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component at a cosine similarity of at least 0.9."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return find_near_duplicates(embeddings, threshold=0.9).select(
        "vec_id", "n_links", "component_id", "kept"
    )


EMBEDDING_DUPLICATES_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y
    ON x.vec_id <> y.vec_id AND CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END
), {_COMPONENTS_SQL}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
    coalesce(first, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON a = vec_id
"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.85 on four-word shingles."""
    joined = jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )
    return joined.documents.select("doc_id", "n_shingles", "component_id", "kept")


JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS_SQL} AS w
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)
), shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM (
        SELECT DISTINCT doc_id, unnest([w[i:i + 3] FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
        FROM worded WHERE len(w) > 0
    )
), links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY a, b, x.n, y.n HAVING 100 * count(*) >= 85 * (x.n + y.n - count(*))
), {_COMPONENTS_SQL}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(first, doc_id) AS component_id, component_id = doc_id AS kept
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n FROM shingles) USING (doc_id) LEFT JOIN components ON a = doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words; return each document's word counts and a hash of the retained words."""
    deduplicated = remove_repeated_substrings(
        read_documents(spark, data_dir), min_words=20
    )
    digest = sha2(array_join(words("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS w FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words
), repeats AS (
    SELECT *, len(passage) = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_later
    FROM windows
), judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the binary token stream, then read back each document's offset, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 shuffled shards of equal row counts; return each document's position and stored text checksum."""
    stored = write_shards(
        read_documents(spark, data_dir),
        new_scratch_path(spark, "shards"),
        N_SHARDS,
        is_stored=True,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return stored.select(
        "doc_id",
        (length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after removing its source's boilerplate lines."""
    evaluated = apply_quality_rules(read_documents(spark, data_dir))
    return evaluated.select("doc_id", *BASE_COLUMNS, "kept", "n_lines_removed")


QUALITY_RULES_SQL = f"""
WITH worded AS (
    SELECT *, {_WORDS_SQL} AS w,
        [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS three, unnest(range(1, len(w) - 1)) AS place
    FROM worded
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list(range(place, place + 3))))) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1) GROUP BY doc_id
), normal AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '{WORD_PATTERN}') AS form
    FROM (
        SELECT doc_id, source, md5(text) AS content, unnest(lines) AS line,
            count(DISTINCT [text]) OVER (PARTITION BY source) AS n_host_documents
        FROM worded
    )
), removals AS (
    SELECT doc_id, count(*) AS n_lines, sum(length(line) + 1) AS n_characters FROM (
        FROM normal
        QUALIFY count(DISTINCT content) OVER (PARTITION BY source, form) > greatest(3, least(n_host_documents / 100, 10))
    ) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(n_characters, 0) <= length(text) AS kept, coalesce(n_lines, 0) AS n_lines_removed
FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN removals USING (doc_id)
"""


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's four best SentencePiece segmentations and whether the best one round-trips."""
    encoded = encode_pieces(
        read_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL), n_best=4
    )
    n_pieces = size("ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "round_trip"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate line runs that span three lines, 50 words or a whole text, and report their sources."""
    deduplicated = remove_repeated_runs(
        read_documents(spark, data_dir), min_run=3, min_words=50
    )
    return deduplicated.select("doc_id", "text", "removed_lines", "copied_from")


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked model on the whole corpus and return each document's pseudo-log-likelihood and perplexity."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(docs, train_window_model(docs))
    return scored.select("doc_id", "n_words", "log_likelihood", "pseudo_perplexity")
