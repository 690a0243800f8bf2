"""Reference SQL (DuckDB dialect) for one repository's citing works, depositor
contacts and citing-field shares."""

from __future__ import annotations

from citeweave.plans.coverage_sql import CORPUS_CTES, GEO_FILTER, MATCH_CTES, MENTION_CTES, clean_doi_sql
from citeweave.plans.records_sql import RECORD_CTES
from citeweave.plans.works_sql import WORK_CTES

_CITING = f"""
citing AS (
  SELECT c.id, upper(c.dataset) AS target_upper, d.openalex_id AS citing_openalex_id,
         d.is_oa AS citing_is_oa, d.type AS citing_openalex_type, d.primary_topic AS citing_primary_topic,
         d.topic_field AS citing_topic_field, year(d.publication_date) AS publication_year
  FROM corpus c LEFT JOIN (SELECT * FROM dedup WHERE doi IS NOT NULL) d ON c.publication = d.doi
  WHERE {GEO_FILTER.replace('repository', 'c.repository')})"""

CITING_WORKS_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},{_CITING}
SELECT * FROM citing"""

DEPOSITOR_CONTACTS_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},{_CITING},{RECORD_CTES}
SELECT c.id, c.target_upper, k.contact_institute, k.contact_city, k.contact_country
FROM citing c LEFT JOIN contacts k ON c.target_upper = k.acc"""

CITING_FIELD_SHARES_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},{_CITING},
counts AS (
  SELECT citing_topic_field AS field, count(*) AS n FROM citing
  WHERE citing_topic_field IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, field) AS r FROM counts),
bucketed AS (
  SELECT CASE WHEN r <= 21 THEN field ELSE 'other' END AS field, sum(n)::BIGINT AS n FROM ranked GROUP BY 1)
SELECT field, n, n / sum(n) OVER () AS share,
       printf('%s (%.1f%%)', field, 100.0 * n / sum(n) OVER ()) AS label
FROM bucketed"""

CITING_DOMAIN_COUNTS_SQL = f"""WITH {CORPUS_CTES.strip()},{WORK_CTES},
domains AS (
  SELECT d.topic_domain AS citing_topic_domain
  FROM corpus c LEFT JOIN (SELECT * FROM dedup WHERE doi IS NOT NULL) d ON c.publication = d.doi
  WHERE {GEO_FILTER.replace('repository', 'c.repository')})
SELECT citing_topic_domain, count(*) AS n FROM domains
WHERE citing_topic_domain IS NOT NULL GROUP BY 1"""

CITED_DOI_WORKLIST_SQL = f"""WITH {MENTION_CTES.strip()},{WORK_CTES}
SELECT DISTINCT accession_number AS doi FROM mention_dois
WHERE repository_europepmc = 'doi' AND accession_number IS NOT NULL AND DOI IN (SELECT doi FROM dedup)"""

CITATIONS_OUTSIDE_YEARS_SQL = f"""WITH {MATCH_CTES.strip()},{WORK_CTES}
SELECT institution, count(*) AS n FROM (
  SELECT unnest(d.lineage) AS institution FROM matches m JOIN dedup d ON m.DOI = d.doi
  WHERE year(d.publication_date) NOT BETWEEN 2013 AND 2024)
GROUP BY institution"""

INSTITUTION_CITATION_RATES_SQL = f"""WITH {MENTION_CTES.strip()},{WORK_CTES},
output AS (SELECT doi, unnest(lineage) AS institution FROM dedup WHERE doi IS NOT NULL),
cites AS (
  SELECT DOI AS doi, upper(accession_number) AS target, bool_or({clean_doi_sql('accession_number')} IS NOT NULL) AS is_doi
  FROM mention_dois WHERE DOI IS NOT NULL GROUP BY ALL),
counts AS (
  SELECT institution, count(DISTINCT o.doi) AS num_works, count(*) FILTER (WHERE is_doi) AS num_doi_citations,
         count(*) FILTER (WHERE NOT is_doi) AS num_accession_citations
  FROM output o LEFT JOIN cites c ON o.doi = c.doi GROUP BY institution)
SELECT *, (num_doi_citations + num_accession_citations) / num_works AS citations_per_work FROM counts"""
