SELECT response_id, total_conveyor, total_conveyor - named AS count_invalid, added AS count_conveyor_add,
       named - added AS count_conveyor_update
FROM (SELECT response_id,
             (SELECT count(*) FROM response_records r WHERE r.response_id = u.response_id) AS total_conveyor,
             (SELECT count(*) FROM carrier_records r WHERE r.response_id = u.response_id) AS named,
             (SELECT count(*) FROM carrier_records r WHERE r.response_id = u.response_id AND record_no = 1
              AND shipment_method NOT IN (SELECT doc_name FROM lookup_docs WHERE doctype = 'Shipping Type')) AS added
      FROM usable_responses u WHERE endpoint = 'conveyors')
