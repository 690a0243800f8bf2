"""Reference SQL (DuckDB dialect) stating what the graph jobs return."""

from __future__ import annotations

from citeweave.plans.coverage_sql import clean_doi_sql

_KEPT = ("NOT (archive LIKE 'communities_infrastructures%' OR archive LIKE 'datasource%' "
         "OR archive LIKE 'organization%' OR archive LIKE 'project%' OR archive LIKE 'relation%')")

GRAPH_CTES = f"""
types AS (
  SELECT id AS openaire_id, type AS openaire_type, archive AS openaire_filename, member AS tarfile_member
  FROM graph_entities WHERE {_KEPT}),
dois AS (
  SELECT openaire_id, p.value AS doi FROM (
    SELECT id AS openaire_id, unnest(pid) AS p FROM graph_entities WHERE {_KEPT})
  WHERE p.scheme = 'doi'),
datasets AS (SELECT DISTINCT openaire_id FROM types WHERE openaire_type = 'dataset'),
extracted AS (
  SELECT source, target, relType.name AS relType_name, provenance.provenance AS provenance,
         provenance.trust AS trust, validated, archive, member, line
  FROM graph_relations
  WHERE relType.name IN ('Cites', 'IsCitedBy', 'References', 'IsReferencedBy', 'IsSupplementedBy', 'IsSupplementTo')
    AND (source IN (SELECT openaire_id FROM datasets) OR target IN (SELECT openaire_id FROM datasets))),
edges AS (
  SELECT source, target, relType_name, provenance, TRY_CAST(trust AS DOUBLE) AS trust, validated,
         archive, member, line
  FROM extracted WHERE relType_name IN ('Cites', 'References', 'IsSupplementedBy')),
endpoints AS (SELECT source AS openaire_id FROM edges UNION SELECT target FROM edges),
corpus_pairs AS (
  SELECT DISTINCT {clean_doi_sql('publication')} AS doi_source, {clean_doi_sql('dataset')} AS doi_target
  FROM citation_assertions
  WHERE {clean_doi_sql('publication')} IS NOT NULL AND {clean_doi_sql('dataset')} IS NOT NULL),
crosstab AS (
  SELECT source, target,
         count(*) FILTER (WHERE relType_name = 'Cites') AS "Cites",
         count(*) FILTER (WHERE relType_name = 'IsSupplementedBy') AS "IsSupplementedBy",
         count(*) FILTER (WHERE relType_name = 'References') AS "References"
  FROM edges GROUP BY source, target),
typed AS (
  SELECT c.*, ts.openaire_type AS source_type, tt.openaire_type AS target_type
  FROM crosstab c LEFT JOIN types ts ON ts.openaire_id = c.source
  LEFT JOIN types tt ON tt.openaire_id = c.target),
relation_doi AS (
  SELECT t.source, t.target, t.source_type, t.target_type, ds.doi AS doi_source, dt.doi AS doi_target,
         EXISTS (SELECT 1 FROM corpus_pairs p WHERE p.doi_source = ds.doi AND p.doi_target = dt.doi) AS in_corpus
  FROM typed t JOIN dois ds ON ds.openaire_id = t.source JOIN dois dt ON dt.openaire_id = t.target)"""

ENTITY_TYPES_SQL = f"WITH {GRAPH_CTES.strip()} SELECT * FROM types"

ENTITY_DOIS_SQL = f"WITH {GRAPH_CTES.strip()} SELECT * FROM dois"

DATASET_IDS_SQL = f"WITH {GRAPH_CTES.strip()} SELECT * FROM datasets"

DATASET_EDGES_SQL = f"""WITH {GRAPH_CTES.strip()}
SELECT source, target, relType_name, provenance, trust, validated FROM extracted"""

ANALYSED_EDGES_SQL = f"""WITH {GRAPH_CTES.strip()}
SELECT source, target, relType_name, provenance, trust, validated FROM edges"""

FIRST_EDGE_PROVENANCE_SQL = f"""WITH {GRAPH_CTES.strip()}
SELECT source, target, provenance, trust, validated FROM edges
QUALIFY row_number() OVER (PARTITION BY source, target
  ORDER BY archive, member, line, relType_name NULLS FIRST, provenance NULLS FIRST,
           trust NULLS FIRST, validated NULLS FIRST) = 1"""

RELATION_CROSSTAB_SQL = f"""WITH {GRAPH_CTES.strip()}
SELECT t.source, t.target, t."Cites", t."IsSupplementedBy", t."References", t.source_type, t.target_type,
       coalesce((SELECT bool_or(r.in_corpus) FROM relation_doi r
                 WHERE r.source = t.source AND r.target = t.target), false) AS in_corpus
FROM typed t"""

RELATION_DOI_SQL = f"WITH {GRAPH_CTES.strip()} SELECT * FROM relation_doi"

ENDPOINT_IDS_SQL = f"WITH {GRAPH_CTES.strip()} SELECT * FROM endpoints"

ENDPOINT_TYPES_SQL = f"""WITH {GRAPH_CTES.strip()}
SELECT * FROM types WHERE openaire_id IN (SELECT openaire_id FROM endpoints)"""

RELATION_TYPE_COUNTS_SQL = f"""WITH {GRAPH_CTES.strip()},
per_pair AS (SELECT source, target, relType_name, count(*) AS edges FROM edges GROUP BY ALL),
held AS (SELECT DISTINCT source, target FROM relation_doi WHERE in_corpus)
SELECT p.relType_name, t.source_type, t.target_type, sum(p.edges)::BIGINT AS num_edges, count(*) AS num_pairs,
       count(h.source) AS num_pairs_in_corpus
FROM per_pair p JOIN typed t USING (source, target) LEFT JOIN held h USING (source, target) GROUP BY 1, 2, 3"""
