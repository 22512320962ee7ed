-- The decisive change of each sales item, unless it is a delete.
FROM (
    FROM sales_doc_log
    WHERE vbeln IS NOT NULL AND posnr IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vbeln, posnr
        ORDER BY recordstamp DESC, list_position(['D', 'U', 'I'], operation_flag) NULLS LAST, log_id DESC
    ) = 1
)
WHERE operation_flag IS DISTINCT FROM 'D'
