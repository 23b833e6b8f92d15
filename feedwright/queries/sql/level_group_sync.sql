SELECT doc_name AS group_name, title, false AS is_new FROM lookup_docs WHERE doctype = 'Level Group'
UNION ALL
SELECT DISTINCT group_type, NULL, true FROM fed_levels
WHERE group_type NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Level Group')
