SELECT ebeln, ebelp, lifnr, matnr,
    coalesce(list_sum([if(retpo <> '', -s.menge, s.menge) FOR s IN schedule]), 0) AS scheduled,
    coalesce(list_sum([if(retpo <> '', -s.wemng, s.wemng) FOR s IN schedule]), 0) AS received,
    scheduled - received AS pending
FROM purchase_items
