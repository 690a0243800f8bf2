"""Reference SQL (DuckDB dialect) stating what the jobs over several sources return."""

from __future__ import annotations

from citeweave.plans.coverage_sql import CORPUS_CTES, MATCH_CTES, MENTION_CTES, clean_doi_sql
from citeweave.plans.graph_sql import GRAPH_CTES
from citeweave.plans.records_sql import RECORD_CTES, REPOSITORY_SUBJECTS_SQL, RESOLVED_METADATA_SQL
from citeweave.plans.works_sql import WORK_CTES

IDENTITY_CTES = f"""{WORK_CTES.strip()},
rows AS (
  SELECT list_filter(['pmid:' || nullif(PMID, ''), 'pmcid:' || nullif(PMCID, ''), 'doi:' || {clean_doi_sql('DOI')}],
                     lambda x: x IS NOT NULL) AS ids
  FROM (SELECT PMID, PMCID, DOI FROM id_crosswalk UNION SELECT pmid, pmcid, doi FROM flat)),
links AS (SELECT DISTINCT a, b FROM (SELECT unnest(ids) AS a, ids FROM rows) r, unnest(r.ids) AS t(b)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)"""

ARTICLE_IDENTITIES_SQL = f"""WITH RECURSIVE {IDENTITY_CTES}
SELECT split_part(a, ':', 1) AS id_type, substr(a, strpos(a, ':') + 1) AS value, min(b) AS article_id, count(*) AS num_ids
FROM reach GROUP BY a"""


def _dataset(x: str) -> str:
    return f"coalesce({clean_doi_sql(x)}, nullif(upper({x}), ''))"


SOURCE_AGREEMENT_SQL = f"""WITH {MENTION_CTES.strip()},{GRAPH_CTES},
links AS (
  SELECT {clean_doi_sql('publication')} AS publication, {_dataset('dataset')} AS dataset, 'corpus' AS origin
  FROM citation_assertions
  UNION ALL SELECT DOI, {_dataset('accession_number')}, 'mentions' FROM mention_dois
  UNION ALL SELECT {clean_doi_sql('doi_source')}, {_dataset('doi_target')}, 'graph' FROM relation_doi
  WHERE source_type = 'publication' AND target_type = 'dataset')
SELECT publication, dataset, bool_or(origin = 'corpus') AS in_corpus, bool_or(origin = 'mentions') AS in_mentions,
       bool_or(origin = 'graph') AS in_graph
FROM links WHERE publication IS NOT NULL AND dataset IS NOT NULL GROUP BY 1, 2"""

DEPOSITOR_ORGANISATIONS_SQL = f"""WITH {CORPUS_CTES.strip()},{RECORD_CTES},
firsts AS (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY q ORDER BY idx) = 1),
found AS (
  SELECT DISTINCT c.acc AS accession, f.first_result_ror_id AS ror_id, f.first_result_name AS name
  FROM contacts c JOIN queries a ON (c.contact_institute, c.contact_city, c.contact_state, c.contact_country)
       IS NOT DISTINCT FROM (a.contact_institute, a.contact_city, a.contact_state, a.contact_country)
  LEFT JOIN firsts f ON a.q = f.q
  WHERE c.acc IS NOT NULL AND c.contact_institute IS NOT NULL)
SELECT f.*, (SELECT count(DISTINCT publication) FROM corpus
             WHERE upper(dataset) = f.accession AND lower(publication) <> 'none') AS num_citations
FROM found f"""

REUSE_FLOWS_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},
cited AS (
  SELECT DISTINCT publication, upper(dataset) AS dataset, a->>'$.id' AS data_ror
  FROM (SELECT publication, dataset, unnest(affiliations) AS a FROM corpus
        WHERE publication IS NOT NULL AND dataset IS NOT NULL)
  WHERE CASE WHEN json_valid(a) THEN a->>'$.id' <> '' ELSE false END),
citing AS (
  SELECT DISTINCT d.doi AS publication, unnest(f.institutions_ror) AS citing_ror
  FROM dedup d JOIN flat f USING (openalex_id, file_name) WHERE d.doi IS NOT NULL)
SELECT data_ror, citing_ror, count(*) AS num_citations, count(DISTINCT dataset) AS num_datasets,
       data_ror = citing_ror AS same_organisation
FROM cited JOIN citing USING (publication) GROUP BY data_ror, citing_ror"""

AFFILIATION_COVERAGE_SQL = f"""WITH {CORPUS_CTES.strip()},{RECORD_CTES},
metadata AS ({RESOLVED_METADATA_SQL}),
flags AS (
  SELECT repository, coalesce(len(affiliations) > 0, false) AS c,
         dataset_is_doi AND dataset IN (SELECT doi FROM metadata WHERE has_affiliation_data) AS g,
         NOT dataset_is_doi AND dataset IS NOT NULL AND upper(dataset) IN (
           SELECT acc FROM contacts WHERE acc IS NOT NULL AND contact_institute IS NOT NULL) AS r
  FROM corpus)
SELECT repository, count(*) AS n, count(*) FILTER (WHERE c) AS num_corpus, count(*) FILTER (WHERE g) AS num_registry,
       count(*) FILTER (WHERE r) AS num_record, count(*) FILTER (WHERE c OR g OR r) AS num_any,
       count(*) FILTER (WHERE c OR g OR r) / count(*) AS share_any
FROM flags GROUP BY repository"""

CITATIONS_EXPORT_SQL = f"""WITH {MATCH_CTES.strip()},{WORK_CTES},
metadata AS ({RESOLVED_METADATA_SQL}),
sheet AS ({REPOSITORY_SUBJECTS_SQL}),
cited AS (
  SELECT m.accession_number AS target, m.PMCID, m.DOI AS citing_doi, d.openalex_id AS citing_openalex_id, m.corpus_id,
         m.corpus_has_affils, year(d.publication_date) AS publication_year, nullif(i.title, '') AS cited_title,
         i.has_affiliation_data AS doi_api_has_affils, i.subjects AS registered,
         CASE WHEN m.repository_europepmc = 'doi' THEN i.repository ELSE m.repository_europepmc END AS cited_repository,
         c.subjects AS asserted
  FROM matches m JOIN dedup d ON m.DOI = d.doi LEFT JOIN metadata i ON i.doi = m.accession_number
  LEFT JOIN corpus c ON c.id = m.corpus_id)
SELECT target, PMCID, cited_repository, {clean_doi_sql('target')} IS NOT NULL AS cited_is_doi, citing_doi,
       CASE WHEN len(asserted) > 0 THEN asserted WHEN len(registered) > 0 THEN registered ELSE s.subjects END AS cited_subjects,
       cited_title, citing_openalex_id, corpus_id, corpus_has_affils, doi_api_has_affils, publication_year
FROM cited LEFT JOIN sheet s ON s.abbreviation = cited_repository"""


def _name(x: str, key: str) -> str:
    """The non-empty text under ``key`` of JSON object text, else null."""
    return (f"CASE WHEN try_cast({x} AS JSON) IS NOT NULL AND json_type(try_cast({x} AS JSON), '$.{key}') = 'VARCHAR' "
            f"THEN nullif(try_cast({x} AS JSON)->>'$.{key}', '') END")


_ANSWERS = """
answers AS (
  SELECT doi, try_cast(body AS JSON) AS body, registry FROM registry_responses r
  WHERE status = 200 AND (registry = 'datacite' OR registry = 'crossref' AND doi IN (
    SELECT doi FROM registry_responses WHERE registry = 'datacite' AND status = 404)))"""

DATASET_AFFILIATIONS_SQL = f"""WITH {CORPUS_CTES.strip()},{RECORD_CTES},{_ANSWERS},
cited AS (SELECT upper(dataset) AS dataset, affiliations FROM corpus WHERE dataset <> ''),
asserted AS (SELECT dataset, unnest(affiliations) AS a FROM cited),
people AS (
  SELECT upper({clean_doi_sql('doi')}) AS dataset, unnest(CASE registry
    WHEN 'datacite' THEN body->'$.data.attributes.creators[*].affiliation[*]' ELSE body->'$.message.author[*].affiliation[*]' END) AS a
  FROM answers),
firsts AS (SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY q ORDER BY idx) = 1),
found AS (
  SELECT dataset, 'corpus' AS source, {_name('a', 'name')} AS name, {_name('a', 'id')} AS ror_id FROM asserted
  UNION SELECT dataset, 'registry', nullif(CASE json_type(a) WHEN 'VARCHAR' THEN a->>'$' WHEN 'OBJECT' THEN a->>'$.name' END, ''), NULL FROM people
  UNION SELECT c.acc, 'record', c.contact_institute, f.first_result_ror_id
  FROM contacts c JOIN queries a ON (c.contact_institute, c.contact_city, c.contact_state, c.contact_country)
       IS NOT DISTINCT FROM (a.contact_institute, a.contact_city, a.contact_state, a.contact_country)
  LEFT JOIN firsts f ON a.q = f.q WHERE c.contact_institute IS NOT NULL)
SELECT * FROM found WHERE (name IS NOT NULL OR ror_id IS NOT NULL) AND dataset IN (SELECT dataset FROM cited)"""

FUNDER_BALANCE_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},
metadata AS ({RESOLVED_METADATA_SQL}),
cited AS (SELECT publication, upper(dataset) AS dataset, funders FROM corpus
          WHERE publication IS NOT NULL AND dataset IS NOT NULL AND lower(publication) <> 'none'),
pairs AS (SELECT DISTINCT publication, dataset FROM cited),
asserted AS (SELECT DISTINCT publication, dataset, coalesce({_name('f', 'name')}, {_name('f', 'funderName')}) AS funder
             FROM (SELECT publication, dataset, unnest(funders) AS f FROM cited)),
registered AS (SELECT DISTINCT dataset, coalesce({_name('f', 'name')}, {_name('f', 'funderName')}) AS funder
               FROM (SELECT upper({clean_doi_sql('doi')}) AS dataset, unnest(funders) AS f FROM metadata)),
received AS (
  SELECT * FROM asserted WHERE funder IS NOT NULL
  UNION SELECT p.publication, p.dataset, r.funder FROM pairs p JOIN registered r USING (dataset)
  WHERE r.funder IS NOT NULL AND (p.publication, p.dataset) NOT IN (SELECT (publication, dataset) FROM asserted WHERE funder IS NOT NULL)),
funded AS (SELECT DISTINCT d.doi AS publication, unnest(list_transform(w.grants, lambda g: g.funder_display_name)) AS funder
           FROM dedup d JOIN scholarly_works w ON split_part(w.id, '/', -1) = d.openalex_id AND w.file_name = d.file_name),
made AS (SELECT p.publication, p.dataset, f.funder FROM pairs p JOIN funded f USING (publication) WHERE f.funder <> ''),
sides AS (SELECT *, true AS r, false AS m FROM received UNION ALL SELECT *, false, true FROM made),
merged AS (SELECT publication, dataset, funder, bool_or(r) AS r, bool_or(m) AS m FROM sides GROUP BY 1, 2, 3)
SELECT funder, count(*) FILTER (WHERE r) AS num_received, count(*) FILTER (WHERE m) AS num_made, count(*) FILTER (WHERE r AND m) AS num_own
FROM merged GROUP BY funder"""

REUSE_RANKING_SQL = f"""WITH RECURSIVE {IDENTITY_CTES},{MENTION_CTES},
clusters AS (SELECT a AS node, min(b) AS article FROM reach GROUP BY a),
named AS (
  SELECT {_dataset('dataset')} AS dataset, CASE WHEN {clean_doi_sql('publication')} IS NOT NULL THEN 'doi:' || {clean_doi_sql('publication')}
         WHEN publication <> '' AND lower(publication) <> 'none' THEN 'pmcid:' || publication END AS node, true AS c
  FROM citation_assertions
  UNION SELECT {_dataset('accession_number')}, CASE WHEN PMCID <> '' AND lower(PMCID) <> 'none' THEN 'pmcid:' || PMCID END, false FROM mentions),
cites AS (SELECT DISTINCT dataset, coalesce(article, node) AS article, c FROM named LEFT JOIN clusters USING (node)
          WHERE dataset IS NOT NULL AND node IS NOT NULL)
SELECT dataset, count(DISTINCT article) AS num_articles, count(DISTINCT article) FILTER (WHERE c) AS num_in_corpus,
       count(DISTINCT article) FILTER (WHERE NOT c) AS num_in_mentions, rank() OVER (ORDER BY count(DISTINCT article) DESC) AS rank
FROM cites GROUP BY dataset"""

_DOI_SOURCES = {
    "id_crosswalk": "SELECT DOI AS v FROM id_crosswalk", "citation_assertions": "SELECT publication AS v FROM citation_assertions",
    "scholarly_works": "SELECT doi AS v FROM flat", "registry_responses": "SELECT doi AS v FROM registry_responses",
    "graph_entities": "SELECT doi AS v FROM dois"}

DOI_QUALITY_SQL = f"WITH {WORK_CTES.strip()},{GRAPH_CTES} " + " UNION ALL ".join(f"""
SELECT '{name}' AS source, count(*) AS num_values, count(*) FILTER (WHERE coalesce(v, '') = '') AS num_missing,
       count(*) FILTER (WHERE v <> '' AND c IS NULL) AS num_invalid, count(*) FILTER (WHERE v = c) AS num_unchanged,
       count(*) FILTER (WHERE v <> c) AS num_changed, count(DISTINCT v) FILTER (WHERE c IS NOT NULL) AS num_spellings,
       count(DISTINCT c) AS num_dois
FROM (SELECT v, {clean_doi_sql('v')} AS c FROM ({query}))""" for name, query in _DOI_SOURCES.items())
