-- The entries of the stored weekly schedules.
SELECT doc_name, generate_subscripts(weekly_schedule, 1)::INT AS idx, unnest(weekly_schedule, recursive := true)
FROM lookup_docs WHERE doctype = 'Shipping Type'
