"""Reference SQL (DuckDB dialect) stating what the work-record jobs return.

The cohort jobs use the institutions present in the most lineage sets (two
for the per-year counts, one for the flags), as the Spark jobs do by default.
"""

from __future__ import annotations

from citeweave.plans.coverage_sql import CORPUS_CTES, clean_doi_sql


def _last_segment(x: str) -> str:
    return f"regexp_extract({x}, '[^/]*$', 0)"


_INSTS = ("list_filter(flatten(list_transform(list_filter(authorships, lambda a: a.institutions IS NOT NULL), "
          "lambda a: a.institutions)), lambda i: i IS NOT NULL)")
_NAMES = "list_transform(grants, lambda g: g.funder_display_name)"

WORK_CTES = f"""
flat AS (
  SELECT {_last_segment('id')} AS openalex_id,
         CASE WHEN starts_with(doi, 'https://doi.org/') THEN substr(doi, 17) ELSE doi END AS doi,
         {_last_segment('ids.pmid')} AS pmid, {_last_segment('ids.pmcid')} AS pmcid,
         try_strptime(publication_date, '%Y-%m-%d')::DATE AS publication_date,
         open_access.is_oa AS is_oa, open_access.oa_url AS oa_url,
         type, type_crossref, cited_by_count, file_name,
         coalesce(list_sort(list_distinct(list_transform({_INSTS}, lambda i: i.id))), []::VARCHAR[]) AS institutions,
         coalesce(list_sort(list_distinct(list_filter(list_transform({_INSTS}, lambda i: i.ror),
                  lambda r: r <> ''))), []::VARCHAR[]) AS institutions_ror,
         coalesce(list_sort(list_distinct(flatten(list_transform(list_filter({_INSTS},
                  lambda i: i.lineage IS NOT NULL), lambda i: i.lineage)))), []::VARCHAR[]) AS lineage,
         CASE WHEN len(list_filter({_NAMES}, lambda n: n IS NULL)) > 0
              THEN list_prepend(NULL, coalesce(list_sort(list_distinct({_NAMES})), []::VARCHAR[]))
              ELSE coalesce(list_sort(list_distinct({_NAMES})), []::VARCHAR[]) END AS funders,
         topics[1].display_name AS primary_topic, topics[1].subfield.display_name AS topic_subfield,
         topics[1].field.display_name AS topic_field, topics[1].domain.display_name AS topic_domain
  FROM scholarly_works),
per_id AS (
  SELECT * FROM flat
  QUALIFY row_number() OVER (PARTITION BY openalex_id ORDER BY file_name NULLS LAST, doi NULLS LAST,
    pmid NULLS LAST, pmcid NULLS LAST, publication_date NULLS LAST, is_oa NULLS LAST, oa_url NULLS LAST,
    type NULLS LAST, type_crossref NULLS LAST, cited_by_count NULLS LAST, institutions NULLS FIRST,
    institutions_ror NULLS FIRST, lineage NULLS FIRST, funders NULLS FIRST) = 1),
dedup AS (
  SELECT * FROM per_id WHERE doi IS NULL
  UNION ALL
  (SELECT * FROM per_id WHERE doi IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY doi ORDER BY file_name, openalex_id) = 1)),
ranked_institutions AS (
  SELECT url, row_number() OVER (ORDER BY count(*) DESC, url) AS pos
  FROM (SELECT unnest(lineage) AS url FROM flat) GROUP BY url),
cohort AS (
  SELECT url, lower({_last_segment('url')}) AS label, pos FROM ranked_institutions WHERE pos <= 2)"""

FLAT_WORKS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT openalex_id, doi, pmid, pmcid, publication_date, is_oa, oa_url, type, type_crossref,
       cited_by_count, file_name FROM flat"""

WORK_INSTITUTION_SETS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT openalex_id, file_name, institutions, institutions_ror, lineage FROM flat"""

WORK_FUNDER_SETS_SQL = f"WITH {WORK_CTES.strip()} SELECT openalex_id, file_name, funders FROM flat"

WORK_PRIMARY_TOPICS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT openalex_id, file_name, primary_topic, topic_subfield, topic_field, topic_domain FROM flat"""

DEDUPLICATED_WORKS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT openalex_id, doi, file_name, publication_date, type, cited_by_count FROM dedup"""

WORK_TYPE_COUNTS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT type, count(*) AS n FROM dedup WHERE type IS NOT NULL GROUP BY type ORDER BY n DESC, type"""

TOPIC_DOMAIN_COUNTS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT f.topic_domain, f.topic_field, count(*) AS n FROM dedup d JOIN flat f USING (openalex_id, file_name)
WHERE f.topic_domain IS NOT NULL AND f.topic_field IS NOT NULL GROUP BY 1, 2"""

WORKS_PER_YEAR_SQL = f"""WITH {WORK_CTES.strip()}
SELECT c.label, year(d.publication_date) AS year, count(*) AS n
FROM dedup d JOIN cohort c ON list_contains(d.lineage, c.url)
WHERE d.publication_date IS NOT NULL GROUP BY 1, 2"""

AFFILIATION_FLAGS_SQL = f"""WITH {WORK_CTES.strip()}
SELECT d.openalex_id, coalesce(list_contains(d.lineage, c.url), false) AS affil_flag
FROM dedup d CROSS JOIN (SELECT url FROM cohort WHERE pos = 1) c"""

_LINEAGE = ("coalesce(list_sort(list_distinct(flatten(list_transform(list_filter(" + _INSTS
            + ", lambda i: i.lineage IS NOT NULL), lambda i: i.lineage)))), []::VARCHAR[])")

COHORT_EXTRACT_SQL = f"""WITH {WORK_CTES.strip()}
SELECT id, doi, publication_date FROM scholarly_works
WHERE len(list_intersect({_LINEAGE}, (SELECT list(url) FROM cohort))) > 0
  AND year(try_strptime(publication_date, '%Y-%m-%d')) BETWEEN 2013 AND 2024"""

WORKS_BY_CORPUS_DOIS_SQL = f"""WITH {CORPUS_CTES.strip()}
SELECT id, {clean_doi_sql('doi')} AS doi_clean FROM scholarly_works
WHERE {clean_doi_sql('doi')} IN (SELECT publication FROM corpus WHERE publication_is_doi)"""

WORKS_BY_IDS_SQL = f"""WITH {CORPUS_CTES.strip()}, {WORK_CTES.strip()}
SELECT id, doi, file_name FROM scholarly_works WHERE {_last_segment('id')} IN (
  SELECT openalex_id FROM dedup WHERE doi IN (SELECT publication FROM corpus))"""

INSTITUTIONS_SQL = "SELECT * FROM institutions"

INSTITUTION_GROUPS_SQL = """
SELECT * FROM (SELECT unnest(list_distinct(lineage)) AS group_id, id, ror, display_name, country_code, type, lineage FROM institutions)
WHERE group_id IS NOT NULL"""
