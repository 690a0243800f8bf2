"""Reference SQL (DuckDB dialect) stating what the coverage jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  The tests run them in DuckDB and compare with the
Spark jobs of ``plans.coverage``; they are specifications, not the
implementation.
"""

from __future__ import annotations

from citeweave.operators.mentions import MISSING_VALUE_TOKENS


def clean_doi_sql(x: str) -> str:
    """DuckDB expression of the DOI canonical form of ``x`` (null when not a DOI)."""
    lowered = f"replace(lower({x}), '‐', '-')"
    matched = f"regexp_extract({lowered}, '10\\.\\p{{Nd}}+/[^\\p{{Z}}\\t-\\r\\x1c-\\x1f\\x85]+', 0)"
    visible = f"regexp_replace({matched}, '[\\p{{C}}\\p{{M}}\\p{{Z}}]', '', 'g')"
    cut = f"split_part({visible}, '#', 1)"
    unquoted = f"replace({cut}, '\"', '')"
    trimmed = f"regexp_replace({unquoted}, '[.,]$', '')"
    return f"(CASE WHEN {x} IS NULL OR {x} = '' OR {matched} = '' THEN NULL ELSE {trimmed} END)"


_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_VALUE_TOKENS)


def _token_null(c: str, alias: str | None = None) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {alias or c}"


# Deduplicated mentions, cleaned crosswalk, mentions with DOIs, typed corpus,
# match keys and matches, as reusable common table expressions.
MENTION_CTES = f"""
raw_mentions AS (
  SELECT {_token_null('accession_number')}, {_token_null('PMCID')}, {_token_null('EXTID')},
         {_token_null('SOURCE')}, {_token_null('repository', 'repository_europepmc')}
  FROM text_mentions),
mentions AS (
  SELECT accession_number, PMCID, EXTID, SOURCE, repository_europepmc FROM raw_mentions
  WHERE PMCID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PMCID, accession_number
    ORDER BY repository_europepmc NULLS LAST, EXTID NULLS LAST, SOURCE NULLS LAST) = 1),
xw AS (
  SELECT PMID, PMCID, {clean_doi_sql('DOI')} AS DOI FROM id_crosswalk
  WHERE PMCID IS NOT NULL AND DOI IS NOT NULL),
crosswalk AS (
  SELECT PMID, PMCID, DOI FROM xw
  QUALIFY row_number() OVER (PARTITION BY PMCID, DOI ORDER BY PMID NULLS LAST) = 1),
mention_dois AS (
  SELECT m.accession_number, m.PMCID, m.EXTID, m.SOURCE, m.repository_europepmc, c.PMID, c.DOI
  FROM mentions m LEFT JOIN crosswalk c ON m.PMCID = c.PMCID)"""

CORPUS_CTES = f"""
corpus AS (
  SELECT id, title, publisher.title AS publisher, journal.title AS journal,
         repository.title AS repository,
         coalesce({clean_doi_sql('publication')}, publication) AS publication,
         coalesce({clean_doi_sql('dataset')}, dataset) AS dataset,
         {clean_doi_sql('publication')} IS NOT NULL AS publication_is_doi,
         {clean_doi_sql('dataset')} IS NOT NULL AS dataset_is_doi,
         CASE WHEN publishedDate LIKE '%Z' THEN try_strptime(publishedDate, '%Y-%m-%dT%H:%M:%SZ')
              ELSE timezone('UTC', try_strptime(publishedDate, '%Y-%m-%dT%H:%M:%S%z')) END AS publishedDate,
         source, affiliations, funders, subjects
  FROM citation_assertions),
match_keys AS (
  SELECT publication AS DOI, upper(dataset) AS target_upper, id AS corpus_id,
         repository AS corpus_repository, coalesce(len(affiliations) > 0, false) AS corpus_has_affils
  FROM corpus WHERE publication IS NOT NULL AND dataset IS NOT NULL)"""

MATCH_CTES = f"""{MENTION_CTES},{CORPUS_CTES},
matches AS (
  SELECT md.accession_number, md.PMCID, md.repository_europepmc, md.DOI,
         upper(md.accession_number) AS target_upper, k.corpus_id, k.corpus_repository, k.corpus_has_affils
  FROM mention_dois md
  LEFT JOIN match_keys k ON md.DOI = k.DOI AND upper(md.accession_number) = k.target_upper)"""

GEO_FILTER = "lower(repository) = 'gene expression omnibus'"

CORPUS_TABLE_SQL = f"WITH {CORPUS_CTES.strip()} SELECT * FROM corpus"

NORMALIZED_DOIS_SQL = f"SELECT PMID, PMCID, DOI, {clean_doi_sql('DOI')} AS doi_clean FROM id_crosswalk"

CLASSIFIED_DATASETS_SQL = f"""
SELECT id, dataset, coalesce({clean_doi_sql('dataset')}, dataset) AS dataset_value,
       {clean_doi_sql('dataset')} IS NOT NULL AS dataset_is_doi
FROM citation_assertions"""

CORPUS_DOI_PAIRS_SQL = f"""
SELECT DISTINCT {clean_doi_sql('publication')} AS doi_source, {clean_doi_sql('dataset')} AS doi_target
FROM citation_assertions
WHERE {clean_doi_sql('publication')} IS NOT NULL AND {clean_doi_sql('dataset')} IS NOT NULL"""

DEDUPLICATED_MENTIONS_SQL = f"WITH {MENTION_CTES.strip()} SELECT * FROM mentions"

CLEAN_CROSSWALK_SQL = f"WITH {MENTION_CTES.strip()} SELECT * FROM crosswalk"

MENTION_DOIS_SQL = f"WITH {MENTION_CTES.strip()} SELECT * FROM mention_dois"

MENTION_MATCHES_SQL = f"WITH {MATCH_CTES.strip()} SELECT * FROM matches"

REPOSITORY_COVERAGE_SQL = f"""
WITH {MATCH_CTES.strip()},
totals AS (SELECT repository_europepmc, count(*) AS row_count_europepmc FROM mention_dois GROUP BY 1),
hits AS (
  SELECT repository_europepmc, count(*) AS n,
         list_sort(list_distinct(list(corpus_repository))) AS names
  FROM matches WHERE corpus_id IS NOT NULL GROUP BY 1)
SELECT t.repository_europepmc, t.row_count_europepmc,
       coalesce(h.n, 0) AS count_matched_in_corpus,
       coalesce(h.n, 0) / t.row_count_europepmc AS pct_matched_in_corpus,
       coalesce(h.names, []::VARCHAR[]) AS names_in_corpus
FROM totals t LEFT JOIN hits h USING (repository_europepmc)"""

MENTIONS_OUTSIDE_CORPUS_SQL = f"""
WITH {MATCH_CTES.strip()}
SELECT * FROM mention_dois md
WHERE NOT EXISTS (SELECT 1 FROM corpus c WHERE c.publication_is_doi AND c.publication = md.DOI)"""

UNMATCHED_ASSERTIONS_SQL = f"""
WITH {MATCH_CTES.strip()}
SELECT id, publication, dataset, repository, dataset_is_doi FROM corpus c
WHERE NOT EXISTS (SELECT 1 FROM matches m WHERE m.corpus_id = c.id)"""

DOI_OVERLAP_SQL = f"""
WITH {MENTION_CTES.strip()},{CORPUS_CTES},
a AS (SELECT DISTINCT publication AS DOI FROM corpus WHERE publication_is_doi),
known AS (SELECT DISTINCT DOI FROM crosswalk WHERE DOI IS NOT NULL)
SELECT count(*) AS num_corpus_dois,
       count(*) FILTER (WHERE DOI IN (SELECT DOI FROM known)) AS num_with_pmcid,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE DOI IN (SELECT DOI FROM known)))::DOUBLE / count(*) END AS share
FROM a"""

ACCESSION_REPOSITORY_COUNTS_SQL = f"""
WITH {CORPUS_CTES.strip()}
SELECT repository, count(*) AS n FROM corpus
WHERE NOT dataset_is_doi AND repository IS NOT NULL GROUP BY repository"""

ACCESSION_PREFIX_COUNTS_SQL = f"""
WITH {CORPUS_CTES.strip()}
SELECT substr(dataset, 1, 3) AS prefix, count(*) AS n FROM corpus
WHERE {GEO_FILTER} AND NOT dataset_is_doi AND dataset IS NOT NULL GROUP BY 1"""

REPEATED_ASSERTION_IDS_SQL = """
SELECT id, count(*) AS n FROM citation_assertions GROUP BY id HAVING count(*) > 1"""

MENTION_NULL_PROFILE_SQL = f"""
WITH {MENTION_CTES.strip()}
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS num_null, count({c}) AS num_not_null "
    "FROM mention_dois"
    for c in ["accession_number", "PMCID", "EXTID", "SOURCE", "repository_europepmc", "PMID", "DOI"])

MENTION_REPOSITORY_COUNTS_SQL = f"""
WITH {MENTION_CTES.strip()}
SELECT repository_europepmc, count(*) AS n FROM mentions
WHERE repository_europepmc IS NOT NULL GROUP BY 1 ORDER BY n DESC, repository_europepmc"""

ACCESSION_MULTIPLICITY_SQL = f"""
WITH {CORPUS_CTES.strip()}
SELECT upper(dataset) AS accession, count(*) AS n FROM corpus WHERE {GEO_FILTER} GROUP BY 1"""

ACCESSION_SAMPLE_SQL = f"""
WITH {CORPUS_CTES.strip()},
candidates AS (
  SELECT DISTINCT upper(dataset) AS accession FROM corpus
  WHERE {GEO_FILTER} AND NOT dataset_is_doi AND dataset IS NOT NULL)
SELECT accession, row_number() OVER (ORDER BY md5('12:' || accession), accession) AS rank
FROM candidates QUALIFY rank <= 500"""

ACCESSION_WORKLIST_SQL = f"""
WITH {CORPUS_CTES.strip()}
SELECT DISTINCT upper(dataset) AS accession FROM corpus
WHERE {GEO_FILTER} AND NOT dataset_is_doi AND dataset IS NOT NULL"""

COMPLETENESS_SQL = """
WITH t AS (SELECT count(*) AS total FROM citation_assertions),
m AS (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field_name, count(*) FILTER (WHERE {cond}) AS num_missing FROM citation_assertions"
    for c, cond in [
        ("id", "id IS NULL OR id = ''"), ("title", "title IS NULL OR title = ''"),
        ("publisher", "publisher IS NULL"), ("journal", "journal IS NULL"),
        ("repository", "repository IS NULL"),
        ("publication", "publication IS NULL OR publication = ''"),
        ("dataset", "dataset IS NULL OR dataset = ''"),
        ("publishedDate", "publishedDate IS NULL OR publishedDate = ''"),
        ("source", "source IS NULL OR source = ''"),
        ("affiliations", "affiliations IS NULL OR len(affiliations) = 0"),
        ("funders", "funders IS NULL OR len(funders) = 0"),
        ("subjects", "subjects IS NULL OR len(subjects) = 0")]) + """)
SELECT field_name, num_missing, total, num_missing::DOUBLE / total AS share_missing,
       printf('%.2f%%', 100.0 * num_missing / total) AS pct_missing
FROM m, t"""

REPOSITORY_CONFLICTS_SQL = f"""WITH {MENTION_CTES.strip()}
SELECT PMCID, accession_number,
       list_sort(list(DISTINCT repository_europepmc) FILTER (WHERE repository_europepmc IS NOT NULL)) AS repositories,
       count(DISTINCT repository_europepmc) AS n_repositories
FROM raw_mentions WHERE PMCID IS NOT NULL
GROUP BY PMCID, accession_number HAVING count(DISTINCT repository_europepmc) > 1"""

SOURCE_COUNTS_SQL = f"""WITH {CORPUS_CTES.strip()}
SELECT source, count(*) AS n, count(*) FILTER (WHERE dataset_is_doi) AS num_doi,
       count(*) FILTER (WHERE dataset IS NOT NULL AND NOT dataset_is_doi) AS num_accession
FROM corpus GROUP BY source"""

REPOSITORY_DISTINCT_COUNTS_SQL = f"""WITH {CORPUS_CTES.strip()}
SELECT repository, count(*) AS n, count(DISTINCT dataset) AS num_datasets,
       count(DISTINCT dataset) FILTER (WHERE dataset_is_doi) AS num_dataset_dois,
       count(DISTINCT publication) AS num_publications,
       count(DISTINCT publication) FILTER (WHERE publication_is_doi) AS num_publication_dois
FROM corpus GROUP BY repository"""

CITING_DOI_WORKLIST_SQL = f"""WITH {CORPUS_CTES.strip()}
SELECT DISTINCT publication AS doi FROM corpus WHERE lower(repository) = 'gene expression omnibus' AND publication_is_doi"""

ACCESSION_KIND_SQL = f"""WITH {CORPUS_CTES.strip()}
SELECT id, publication, dataset FROM corpus
WHERE lower(repository) = 'gene expression omnibus' AND NOT dataset_is_doi AND starts_with(dataset, 'GSE')"""

CO_CITATIONS_SQL = f"""WITH {MENTION_CTES.strip()},
held AS (SELECT DISTINCT PMCID, repository_europepmc AS name FROM mentions WHERE repository_europepmc IS NOT NULL),
totals AS (SELECT name, count(*) AS n FROM held GROUP BY name),
pairs AS (SELECT a.name AS repository_a, b.name AS repository_b, count(*) AS num_both
          FROM held a JOIN held b ON a.PMCID = b.PMCID AND a.name < b.name GROUP BY ALL)
SELECT p.*, a.n + b.n - num_both AS num_either, num_both / (a.n + b.n - num_both) AS similarity
FROM pairs p JOIN totals a ON a.name = repository_a JOIN totals b ON b.name = repository_b"""
