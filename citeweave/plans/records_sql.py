"""Reference SQL (DuckDB dialect) stating what the record, affiliation and
registry-metadata jobs return."""

from __future__ import annotations

from citeweave.plans.coverage_sql import MENTION_CTES

_PAIR = "'!([^\\r\\n]*?) = ([^\\r\\n]*)'"
_SPACE = "[\\p{Z}\\t-\\r\\x1c-\\x1f\\x85]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _last_value(name: str) -> str:
    return (f"vs[list_filter(range(1, len(ks) + 1), lambda i: contains(ks[i], '{name}'))[-1]] "
            f"AS {name}")


RECORD_CTES = f"""
recs AS (
  SELECT line->>'$.acc_no' AS acc_no, line->>'$.api_response' AS api_response, file_name, line_no
  FROM record_lines WHERE json_valid(line) AND json_type(line) = 'OBJECT'),
pairs AS (
  SELECT acc_no AS acc, file_name, line_no,
         regexp_extract_all(coalesce(api_response, ''), {_PAIR}, 1) AS ks,
         regexp_extract_all(coalesce(api_response, ''), {_PAIR}, 2) AS vs
  FROM recs),
fields AS (
  SELECT acc, file_name, line_no, CASE WHEN len(ks) = 0 THEN NULL ELSE i - 1 END AS pos,
         ks[i] AS key, vs[i] AS value
  FROM pairs, unnest(CASE WHEN len(ks) = 0 THEN [NULL::BIGINT] ELSE range(1, len(ks) + 1) END) AS t(i)),
contacts AS (
  SELECT acc, {_last_value('contact_institute')}, {_last_value('contact_department')},
         {_last_value('contact_laboratory')}, {_last_value('contact_city')},
         {_last_value('contact_state')}, {_last_value('contact_country')}
  FROM pairs),
field_counts AS (
  SELECT acc, file_name, line_no, key, count(*) AS n FROM fields WHERE key IS NOT NULL
  GROUP BY acc, file_name, line_no, key),
affiliations AS (
  SELECT DISTINCT contact_institute, contact_city, contact_state, contact_country
  FROM contacts WHERE contact_institute IS NOT NULL),
queries AS (
  SELECT *, concat_ws(', ', {_trim("coalesce(contact_institute, '')")},
                      nullif({_trim("coalesce(contact_city, '')")}, ''),
                      nullif({_trim("coalesce(contact_state, '')")}, ''),
                      nullif({_trim("coalesce(contact_country, '')")}, '')) AS q
  FROM affiliations),
candidates AS (
  SELECT idx, q, items[1].organization.id AS first_result_ror_id,
         items[1].organization.names[1].value AS first_result_name,
         items[1].chosen AS first_result_chosen, items[1].score AS first_result_score,
         items[1].substring AS first_result_substring
  FROM org_candidates)"""

PARSED_RECORDS_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM recs"

REJECTED_LINES_SQL = """SELECT file_name, line_no, line FROM record_lines
WHERE NOT CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"""

RECORD_PAIRS_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM fields"

RECORD_CONTACTS_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM contacts"

CONTACT_INSTITUTE_COUNTS_SQL = f"""WITH {RECORD_CTES.strip()}
SELECT contact_institute, count(*) AS n FROM contacts GROUP BY 1"""

RECORD_FIELD_COUNTS_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM field_counts"

RECORD_FIELD_STATS_SQL = f"""WITH {RECORD_CTES.strip()},
total AS (SELECT count(*) AS n_records FROM recs)
SELECT key, sum(n)::DOUBLE / n_records AS mean_count, count(*)::DOUBLE / n_records AS share_present,
       max(n) AS max_count
FROM field_counts, total GROUP BY key, n_records"""

PENDING_ACCESSIONS_SQL = f"""WITH {MENTION_CTES.strip()},{RECORD_CTES}
SELECT DISTINCT upper(accession_number) AS accession FROM mentions
WHERE repository_europepmc = 'geo' AND accession_number IS NOT NULL
  AND upper(accession_number) NOT IN (SELECT upper(acc_no) FROM recs WHERE acc_no IS NOT NULL)"""

DISTINCT_RECORDS_SQL = f"WITH {RECORD_CTES.strip()} SELECT DISTINCT acc_no, api_response FROM recs"

DISTINCT_AFFILIATIONS_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM affiliations"

AFFILIATION_QUERIES_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM queries"

FIRST_CANDIDATES_SQL = f"WITH {RECORD_CTES.strip()} SELECT * FROM candidates"

RECONCILED_AFFILIATIONS_SQL = f"""WITH {RECORD_CTES.strip()}
SELECT a.contact_institute, a.q, c.first_result_ror_id, c.first_result_name, c.first_result_chosen,
       c.first_result_score
FROM queries a LEFT JOIN candidates c ON a.q = c.q"""


def _registry_columns(root: str, people: str, title: str, subjects: str, funders: str) -> str:
    return f"""doi, json_extract_string(body, '{root}.publisher') AS repository,
  coalesce(len(list_filter(json_extract(body, '{root}.{people}[*].affiliation'),
                           lambda a: json_type(a) = 'ARRAY' AND json_array_length(a) > 0)) > 0, false)
    AS has_affiliation_data,
  CASE WHEN coalesce(json_array_length(body, '{root}.{title.split('[')[0]}'), 0) > 0
       THEN json_extract_string(body, '{root}.{title}') ELSE '' END AS title,
  coalesce(json_extract_string(body, '{root}.{subjects}'), []::VARCHAR[]) AS subjects,
  coalesce(json_extract(body, '{root}.{funders}[*]')::VARCHAR[], []::VARCHAR[]) AS funders"""


DATACITE_METADATA_SQL = f"""
SELECT {_registry_columns('$.data.attributes', 'creators', 'titles[0].title', 'subjects[*].subject',
                          'fundingReferences')},
  json_extract_string(body, '$.data.attributes.prefix') AS prefix,
  json_extract_string(body, '$.data.attributes.suffix') AS suffix
FROM registry_responses WHERE registry = 'datacite' AND status = 200"""

CROSSREF_METADATA_SQL = f"""
SELECT {_registry_columns('$.message', 'author', 'title[0]', 'subject[*]', 'funding')},
  split_part(doi, '/', 1) AS prefix,
  CASE WHEN strpos(doi, '/') > 0 THEN substr(doi, strpos(doi, '/') + 1) END AS suffix
FROM registry_responses WHERE registry = 'crossref' AND status = 200"""

RESOLVED_METADATA_SQL = f"""
{DATACITE_METADATA_SQL}
UNION ALL
SELECT * FROM ({CROSSREF_METADATA_SQL}) c
WHERE c.doi IN (SELECT doi FROM registry_responses WHERE registry = 'datacite' AND status = 404)"""

REPOSITORY_SUBJECTS_SQL = f"""
SELECT CASE abbr WHEN 'dbsnp' THEN 'refsnp' WHEN 'ena.embl' THEN 'gen' WHEN 'GO' THEN 'go'
                 WHEN 'insdc.gca' THEN 'gca' WHEN 'pride' THEN 'pxd' WHEN 'ega.dataset' THEN 'ega'
                 WHEN 'biomodels.db' THEN 'biomodels' ELSE abbr END AS abbreviation,
       string_split(fos_mapping, '; ') AS subjects
FROM (SELECT {_trim('abbreviation')} AS abbr, fos_mapping FROM repository_sheet
      WHERE title IS NOT NULL AND abbreviation IS NOT NULL AND fos_mapping IS NOT NULL)
WHERE NOT contains(fos_mapping, 'omit from v2')"""

QUALIFIED_CONTACTS_SQL = f"""WITH {RECORD_CTES.strip()},
named AS (
  SELECT file_name, line_no, key, value FROM fields
  WHERE regexp_matches(key, 'contact_(institute|department|laboratory|city|state|country)')
  QUALIFY row_number() OVER (PARTITION BY file_name, line_no, key ORDER BY pos DESC) = 1)
SELECT r.acc_no AS acc, left(r.acc_no, 3) AS acc_prefix, r.file_name, r.line_no, n.key, n.value
FROM recs r LEFT JOIN named n USING (file_name, line_no)"""
