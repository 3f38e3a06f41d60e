"""DuckDB SQL that states the result of queries whose answer SQL can express.

Views carry the table names. Instants and parameters are those the queries
use by default.
"""

AS_OF_US = "epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00')"
RESERVED = "('runs', 'curated', 'documents', 'athena-results', 'linked', 'ocr', 'tables')"

FOLDERS = f"""
folders AS (
  SELECT DISTINCT split_part(key, '/', 1) AS partida_registral FROM bucket_objects
  WHERE strpos(key, '/') > 0 AND split_part(key, '/', 1) <> ''
    AND split_part(key, '/', 1) NOT IN {RESERVED})"""

DOC_IDS = """
doc_ids AS (
  SELECT DISTINCT substr(seg, 9, length(seg) - 12) AS partida_registral
  FROM (SELECT key, regexp_extract(key, '[^/]*$') AS seg FROM bucket_objects)
  WHERE starts_with(key, 'documents/partida_') AND starts_with(seg, 'partida_')
    AND ends_with(seg, '.pdf'))"""

INDEX_IDS = """
index_ids AS (SELECT DISTINCT partida_registral FROM registry_records)"""

OUTPUTS = """
outputs AS (
  SELECT key, p AS prefix,
         substr(key, length(p) * 2 + 7, length(key) - (length(p) * 2 + 6) - 5) AS partida_registral,
         last_modified
  FROM bucket_objects, (VALUES ('linked'), ('ocr'), ('tables')) v(p)
  WHERE starts_with(key, p || '/' || p || '_ocr_') AND ends_with(key, '.json'))"""


def _fresh(lm: str, ttl: str) -> str:
    return f"coalesce(({AS_OF_US} - epoch_us({lm})) <= CAST({ttl} AS BIGINT) * 1000000, false)"


REPORTS_SQL = {
    "legacy_folders": f"WITH {FOLDERS} SELECT partida_registral FROM folders",
    "document_ids": f"WITH {DOC_IDS} SELECT partida_registral FROM doc_ids",
    "legacy_keys": f"""WITH {FOLDERS}
        SELECT partida_registral, partida_registral || '/metadata.json' AS metadata_key,
               partida_registral || '/partida_' || partida_registral || '.pdf' AS pdf_key
        FROM folders""",
    "limit_folders": f"""WITH {FOLDERS}
        SELECT CAST(rank AS INTEGER) AS rank, partida_registral FROM (
          SELECT row_number() OVER (ORDER BY partida_registral || '/') AS rank, partida_registral
          FROM folders) WHERE rank <= 100""",
    "cleanup_plan": f"""WITH {FOLDERS}
        SELECT b.key, f.partida_registral, b.size FROM bucket_objects b
        JOIN folders f ON strpos(b.key, '/') > 0 AND split_part(b.key, '/', 1) = f.partida_registral""",
    "cleanup_losses": f"""WITH {FOLDERS}, {INDEX_IDS}, inside AS (
          SELECT b.*, f.partida_registral,
                 CASE b.key WHEN f.partida_registral || '/metadata.json' THEN 'metadata'
                            WHEN f.partida_registral || '/partida_' || f.partida_registral || '.pdf'
                            THEN 'document' ELSE 'other' END AS kind
          FROM bucket_objects b JOIN folders f
            ON strpos(b.key, '/') > 0 AND split_part(b.key, '/', 1) = f.partida_registral
          WHERE b.size IS DISTINCT FROM 0)
        SELECT key, partida_registral, kind, size, last_modified FROM inside i
        WHERE NOT (kind = 'metadata' AND partida_registral IN (SELECT partida_registral FROM index_ids))
          AND NOT (kind = 'document' AND EXISTS (
            SELECT 1 FROM bucket_objects d WHERE d.size = i.size
              AND d.key = 'documents/partida_' || i.partida_registral || '.pdf'))""",
    "suggest_ids": r"""WITH alike AS (
          SELECT id, ltrim(translate(trim(id, E' \t\n\r'), 'abcdefghijklmnopqrstuvwxyz',
                                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS loose
          FROM (SELECT partida_registral AS id FROM lookup_requests
                UNION SELECT partida_registral FROM registry_records) WHERE id IS NOT NULL),
        asked AS (SELECT partida_registral AS requested_id, count(*) AS requests
                  FROM lookup_requests GROUP BY ALL),
        stored AS (SELECT DISTINCT partida_registral FROM registry_records)
        SELECT requested_id, partida_registral, requests
        FROM asked JOIN alike a ON a.id = requested_id JOIN alike b ON b.loose = a.loose
        JOIN stored ON partida_registral = b.id
        WHERE a.loose <> '' AND requested_id NOT IN (SELECT partida_registral FROM stored)""",
    "prefix_storage_summary": f"""
        SELECT area, count(*) AS objects, CAST(sum(size) AS BIGINT) AS bytes,
               min(last_modified) AS oldest, max(last_modified) AS newest
        FROM (SELECT *, CASE WHEN strpos(key, '/') = 0 THEN '(root)'
                             WHEN split_part(key, '/', 1) IN {RESERVED} THEN split_part(key, '/', 1)
                             ELSE 'legacy' END AS area FROM bucket_objects)
        GROUP BY area""",
    "document_key": """
        SELECT DISTINCT partida_registral,
               'documents/partida_' || partida_registral || '.pdf' AS document_key
        FROM registry_records""",
    "output_key": """
        SELECT request_id,
               output_prefix || '/' || output_prefix || '_ocr_' || partida_registral || '.json'
                   AS output_key,
               'linked/linked_ocr_' || partida_registral || '.json' AS linked_output_key
        FROM lookup_requests""",
    "object_uri": "SELECT key, 's3://registry-lake/' || key AS uri FROM bucket_objects",
    "list_objects": """
        SELECT key, size, last_modified FROM bucket_objects
        WHERE starts_with(key, 'documents/partida_')""",
    "index_keys": "SELECT DISTINCT partida_registral FROM registry_records",
    "fresh_objects": f"SELECT key, {_fresh('last_modified', '172800')} AS fresh FROM bucket_objects",
    "metadata_exists": """
        SELECT r.request_id, r.partida_registral,
               EXISTS (SELECT 1 FROM registry_records x
                       WHERE x.partida_registral = r.partida_registral) AS has_metadata
        FROM lookup_requests r""",
    "document_exists": """
        SELECT r.request_id,
               EXISTS (SELECT 1 FROM bucket_objects b
                       WHERE b.key = 'documents/partida_' || r.partida_registral || '.pdf')
                   AS has_document
        FROM lookup_requests r""",
    "record_complete": """
        SELECT request_id, has_metadata, has_document, has_metadata AND has_document AS complete
        FROM (SELECT r.request_id,
                     EXISTS (SELECT 1 FROM registry_records x
                             WHERE x.partida_registral = r.partida_registral) AS has_metadata,
                     EXISTS (SELECT 1 FROM bucket_objects b
                             WHERE b.key = 'documents/partida_' || r.partida_registral || '.pdf')
                         AS has_document
              FROM lookup_requests r)""",
    "object_last_modified": """
        SELECT r.request_id, r.k AS output_key, b.last_modified
        FROM (SELECT request_id,
                     output_prefix || '/' || output_prefix || '_ocr_' || partida_registral
                         || '.json' AS k
              FROM lookup_requests) r
        LEFT JOIN bucket_objects b ON b.key = r.k""",
    "recent_outputs": f"""
        SELECT r.request_id, {_fresh('b.last_modified', 'coalesce(r.ttl_seconds, 31536000)')} AS fresh
        FROM (SELECT request_id, ttl_seconds,
                     output_prefix || '/' || output_prefix || '_ocr_' || partida_registral
                         || '.json' AS k
              FROM lookup_requests) r
        LEFT JOIN bucket_objects b ON b.key = r.k""",
    "recent_linked_outputs": f"""
        SELECT r.request_id,
               CASE WHEN r.ttl_seconds IS NULL THEN NULL
                    ELSE {_fresh('b.last_modified', 'r.ttl_seconds')} END AS fresh
        FROM (SELECT request_id, ttl_seconds,
                     'linked/linked_ocr_' || partida_registral || '.json' AS k
              FROM lookup_requests) r
        LEFT JOIN bucket_objects b ON b.key = r.k""",
    "objects_exist": """
        SELECT p.request_id, p.kind, p.key, b.key IS NOT NULL AS "exists", b.size, b.last_modified
        FROM (SELECT request_id, 'metadata' AS kind, partida_registral || '/metadata.json' AS key
              FROM lookup_requests
              UNION ALL
              SELECT request_id, 'legacy_pdf',
                     partida_registral || '/partida_' || partida_registral || '.pdf'
              FROM lookup_requests
              UNION ALL
              SELECT request_id, 'document', 'documents/partida_' || partida_registral || '.pdf'
              FROM lookup_requests
              UNION ALL
              SELECT request_id, 'output',
                     output_prefix || '/' || output_prefix || '_ocr_' || partida_registral || '.json'
              FROM lookup_requests) p
        LEFT JOIN bucket_objects b ON b.key = p.key""",
    "missing_in_index": f"""WITH {FOLDERS}
        SELECT partida_registral FROM folders
        EXCEPT SELECT partida_registral FROM registry_records""",
    "missing_documents": f"""WITH {FOLDERS}, {DOC_IDS}
        SELECT partida_registral FROM folders EXCEPT SELECT partida_registral FROM doc_ids""",
    "sample_missing": f"""WITH {FOLDERS}, {DOC_IDS},
        missing AS (
          SELECT 'index' AS "check", partida_registral FROM
            (SELECT partida_registral FROM folders
             EXCEPT SELECT partida_registral FROM registry_records)
          UNION ALL
          SELECT 'documents', partida_registral FROM
            (SELECT partida_registral FROM folders EXCEPT SELECT partida_registral FROM doc_ids))
        SELECT "check", CAST(rank AS INTEGER) AS rank, partida_registral FROM (
          SELECT "check", partida_registral,
                 row_number() OVER (PARTITION BY "check" ORDER BY partida_registral) AS rank
          FROM missing) WHERE rank <= 5""",
    "verification_report": f"""WITH {FOLDERS}, {DOC_IDS}, {INDEX_IDS},
        c AS (SELECT
          (SELECT count(*) FROM index_ids) AS index_ids,
          (SELECT count(*) FROM doc_ids) AS document_ids,
          (SELECT count(*) FROM folders) AS legacy_folders,
          (SELECT count(*) FROM (SELECT partida_registral FROM folders
                                 EXCEPT SELECT partida_registral FROM index_ids)) AS missing_in_index,
          (SELECT count(*) FROM (SELECT partida_registral FROM folders
                                 EXCEPT SELECT partida_registral FROM doc_ids)) AS missing_documents)
        SELECT *, missing_in_index = 0 AND missing_documents = 0 AS passed FROM c""",
    "orphan_documents": f"""WITH {FOLDERS}, {DOC_IDS}
        SELECT d.partida_registral, 'documents/partida_' || d.partida_registral || '.pdf' AS key,
               b.size, d.partida_registral IN (SELECT partida_registral FROM folders) AS in_legacy
        FROM doc_ids d
        LEFT JOIN bucket_objects b ON b.key = 'documents/partida_' || d.partida_registral || '.pdf'
        WHERE d.partida_registral NOT IN (SELECT partida_registral FROM registry_records)""",
    "orphan_outputs": f"""WITH {OUTPUTS}
        SELECT key, prefix, partida_registral, last_modified FROM outputs
        WHERE partida_registral NOT IN (SELECT partida_registral FROM registry_records)""",
    "download_manifest": """
        SELECT DISTINCT partida_registral, 'documents/partida_' || partida_registral || '.pdf' AS key,
               's3://registry-lake/documents/partida_' || partida_registral || '.pdf' AS uri,
               'GET' AS method, 'application/pdf' AS content_type,
               TIMESTAMPTZ '2025-01-08 00:00:00+00' AS expires_at
        FROM registry_records""",
    "upload_manifest": f"""WITH {INDEX_IDS}, {OUTPUTS}
        SELECT i.partida_registral, 'linked/linked_ocr_' || i.partida_registral || '.json' AS key,
               's3://registry-lake/linked/linked_ocr_' || i.partida_registral || '.json' AS uri,
               'PUT' AS method, 'application/json' AS content_type,
               TIMESTAMPTZ '2025-01-02 00:00:00+00' AS expires_at
        FROM index_ids i
        WHERE NOT EXISTS (SELECT 1 FROM outputs o
                          WHERE o.prefix = 'linked' AND o.partida_registral = i.partida_registral
                            AND {_fresh('o.last_modified', '31536000')})""",
    "completeness_report": f"""WITH {INDEX_IDS}, {DOC_IDS}, {OUTPUTS},
        flags AS (
          SELECT i.partida_registral,
                 EXISTS (SELECT 1 FROM bucket_objects b
                         WHERE b.key = 'documents/partida_' || i.partida_registral || '.pdf') AS doc,
                 EXISTS (SELECT 1 FROM outputs o
                         WHERE o.prefix = 'linked' AND o.partida_registral = i.partida_registral
                           AND {_fresh('o.last_modified', '31536000')}) AS linked
          FROM index_ids i)
        SELECT count(*) AS index_ids, count(*) FILTER (WHERE doc) AS with_document,
               count(*) FILTER (WHERE linked) AS with_fresh_linked,
               count(*) FILTER (WHERE doc AND linked) AS with_both,
               (SELECT count(*) FROM doc_ids
                WHERE partida_registral NOT IN (SELECT partida_registral FROM index_ids))
                   AS documents_without_record
        FROM flags""",
    "records_without_document": f"""WITH {INDEX_IDS}, {FOLDERS}
        SELECT i.partida_registral,
               i.partida_registral IN (SELECT partida_registral FROM folders) AS in_legacy,
               EXISTS (SELECT 1 FROM bucket_objects b
                       WHERE b.key = i.partida_registral || '/partida_' || i.partida_registral
                                     || '.pdf') AS has_legacy_pdf
        FROM index_ids i
        WHERE NOT EXISTS (SELECT 1 FROM bucket_objects b
                          WHERE b.key = 'documents/partida_' || i.partida_registral || '.pdf')""",
    "pending_outputs": f"""WITH {INDEX_IDS}, {OUTPUTS},
        complete AS (
          SELECT partida_registral FROM index_ids i
          WHERE EXISTS (SELECT 1 FROM bucket_objects b
                        WHERE b.key = 'documents/partida_' || i.partida_registral || '.pdf'))
        SELECT v.p AS prefix, c.partida_registral, o.last_modified
        FROM complete c CROSS JOIN (VALUES ('linked'), ('ocr'), ('tables')) v(p)
        LEFT JOIN outputs o ON o.prefix = v.p AND o.partida_registral = c.partida_registral
        WHERE NOT {_fresh('o.last_modified', '31536000')}""",
    "profile_records": """
        SELECT partida_registral,
               CAST((busqueda_id IS NULL)::INT + (oficina_registral IS NULL)::INT
                    + (area_registral IS NULL)::INT + (total_pages IS NULL)::INT
                    + (asientos IS NULL)::INT + (fichas IS NULL)::INT + (folios IS NULL)::INT
                    + (raw_response IS NULL)::INT + (scraped_at IS NULL)::INT
                    + (is_sarp IS NULL)::INT + (sarp_source IS NULL)::INT AS INTEGER) AS null_fields,
               CAST(len(asientos) AS INTEGER) AS n_asientos, CAST(len(fichas) AS INTEGER) AS n_fichas,
               CAST(len(folios) AS INTEGER) AS n_folios,
               CAST(length(raw_response) AS INTEGER) AS raw_response_chars
        FROM registry_records""",
    "column_null_counts": " UNION ALL ".join(
        f"""SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL)
               AS null_rows, count(*) FILTER (WHERE {e}) AS empty_rows FROM registry_records"""
        for c, e in [
            ("partida_registral", "partida_registral = ''"), ("busqueda_id", "busqueda_id = ''"),
            ("oficina_registral", "oficina_registral = ''"), ("area_registral", "area_registral = ''"),
            ("total_pages", "false"), ("asientos", "len(asientos) = 0"),
            ("fichas", "len(fichas) = 0"), ("folios", "len(folios) = 0"),
            ("raw_response", "raw_response = ''"), ("scraped_at", "scraped_at = ''"),
            ("is_sarp", "false"), ("sarp_source", "sarp_source = ''")]),
    "explode_asientos": """
        SELECT r.partida_registral, CAST(i AS INTEGER) AS position, r.asientos[i].codActo AS codActo,
               r.asientos[i].descActo AS descActo, r.asientos[i].letraRubro AS letraRubro,
               r.asientos[i].numPag AS numPag, r.asientos[i].fechaInscripcion AS fechaInscripcion,
               CAST(len(r.asientos[i].listPag) AS INTEGER) AS pages
        FROM registry_records r, range(1, coalesce(len(r.asientos), 0) + 1) t(i)""",
    "explode_pages": """
        SELECT r.partida_registral, 'asiento' AS source, CAST(i AS INTEGER) AS item_pos,
               CAST(j AS INTEGER) AS page_pos, r.asientos[i].listPag[j].pagina AS pagina,
               r.asientos[i].listPag[j].nroPagRef AS nroPagRef
        FROM registry_records r, range(1, coalesce(len(r.asientos), 0) + 1) t(i),
             range(1, coalesce(len(r.asientos[i].listPag), 0) + 1) u(j)
        UNION ALL
        SELECT r.partida_registral, 'ficha', CAST(i AS INTEGER), CAST(j AS INTEGER),
               r.fichas[i].listPag[j].pagina, r.fichas[i].listPag[j].nroPagRef
        FROM registry_records r, range(1, coalesce(len(r.fichas), 0) + 1) t(i),
             range(1, coalesce(len(r.fichas[i].listPag), 0) + 1) u(j)""",
    "records_with_fichas": """
        SELECT partida_registral, CAST(len(fichas) AS INTEGER) AS n_fichas,
               fichas[1].numFicha AS numFicha, fichas[1].fichaBis AS fichaBis,
               fichas[1].idImgFicha AS idImgFicha, fichas[1].numPag AS numPag,
               CAST(len(fichas[1].listPag) AS INTEGER) AS first_listpag_pages
        FROM registry_records WHERE len(fichas) > 0""",
    "duplicate_keys_in_index": """
        SELECT partida_registral, count(*) AS rows, count(DISTINCT r) AS distinct_rows
        FROM registry_records r GROUP BY partida_registral HAVING count(*) >= 2""",
    "sql_entries_per_office": """
        SELECT oficina_registral, count(*) AS records,
               count(DISTINCT partida_registral) AS distinct_ids,
               CAST(sum(coalesce(len(asientos), 0)) AS BIGINT) AS entries,
               CAST(sum(coalesce(list_sum(list_transform(
                   asientos, lambda a: coalesce(len(a.listPag), 0))), 0)) AS BIGINT) AS pages,
               CAST(sum(coalesce(len(list_filter(asientos, lambda a: a.esSARP)), 0)) AS BIGINT)
                   AS sarp_entries
        FROM registry_records GROUP BY oficina_registral""",
    "read_objects": """
        SELECT r.partida_registral, r.partida_registral || '/metadata.json' AS key,
               m.key IS NOT NULL AS found, m.body AS content
        FROM (SELECT DISTINCT partida_registral FROM lookup_requests
              WHERE partida_registral IS NOT NULL) r
        LEFT JOIN metadata_files m ON m.key = r.partida_registral || '/metadata.json'""",
    "office_name_variants": """
        WITH spellings AS (
          SELECT oficina_registral, count(*) AS records,
                 count(DISTINCT partida_registral) AS distinct_ids,
                 upper(trim(oficina_registral)) AS office
          FROM registry_records WHERE oficina_registral IS NOT NULL
          GROUP BY oficina_registral)
        SELECT office, oficina_registral AS spelling, records, distinct_ids FROM spellings
        WHERE office IN (SELECT office FROM spellings GROUP BY office HAVING count(*) >= 2)""",
    "output_freshness_by_prefix": f"""WITH {OUTPUTS}
        SELECT prefix, count(*) AS outputs,
               count(*) FILTER (WHERE {_fresh('last_modified', '31536000')}) AS fresh,
               count(*) FILTER (WHERE NOT {_fresh('last_modified', '31536000')}) AS stale,
               count(*) FILTER (WHERE partida_registral NOT IN
                                (SELECT partida_registral FROM registry_records)) AS orphaned
        FROM outputs GROUP BY prefix""",
    "sql_query": """
        SELECT r.partida_registral, r.oficina_registral, CAST(i AS INTEGER) AS entry_pos,
               r.asientos[i].codActo AS codActo, r.asientos[i].descActo AS descActo,
               r.asientos[i].listPag[j].pagina AS pagina,
               r.asientos[i].listPag[j].nroPagRef AS nroPagRef
        FROM registry_records r, range(1, coalesce(len(r.asientos), 0) + 1) t(i),
             range(1, coalesce(len(r.asientos[i].listPag), 0) + 1) u(j)""",
}
