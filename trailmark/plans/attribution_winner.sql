SELECT conversion_id, broker_id, conversion_seconds, is_converted, conversion_mapped_count,
       conversion_mapped_count > 1 AS is_several_conversion
FROM winner
