SELECT ebeln, ebelp, entry_no, name1 AS vendor_name, s.eindt AS due_date,
    if(retpo <> '', -s.menge, s.menge) AS scheduled, if(retpo <> '', -s.wemng, s.wemng) AS received,
    scheduled - received AS pending, if(elikz = 'X' OR s.wemng > s.menge, 0, s.menge - s.wemng) AS open_quantity,
    s.wamng - s.wemng AS in_transit, coalesce(list_sum([c.menge FOR c IN confirmations]), 0) AS confirmed,
    list_max([c.eindt FOR c IN confirmations]) AS last_confirmed
FROM (SELECT *, unnest(schedule) AS s, generate_subscripts(schedule, 1) AS entry_no FROM purchase_items)
LEFT JOIN business_partners ON partner_id = lifnr
