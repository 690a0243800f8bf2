"""citeweave: Spark jobs for data-citation analytics.

Data citations are links from a publication to a dataset, named either by a
DOI or by a repository accession number.  The package ingests citation
assertions, text-mined mentions, scholarly-graph dumps and bibliographic
records; normalises their identifiers; reconciles the sources against one
another; enriches citations with institutions, funders and subjects; and
reports coverage, metadata completeness and citation trends.

Layout:

* ``functions``  - column expressions (DOI canonical form, text helpers).
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``sources``    - readers and writers for the raw file formats.
* ``plans``      - table-level jobs taking ``(spark, tables_folder)`` and
                   command-line entry points that write outputs.
* ``streaming``  - the incremental (Structured Streaming) mention ingest.
"""

__version__ = "0.1.0"
