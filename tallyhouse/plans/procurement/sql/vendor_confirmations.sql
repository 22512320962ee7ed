SELECT ebeln, ebelp, entry_no, lifnr, name1 AS vendor_name, list_max([s.eindt FOR s IN schedule]) AS due_date,
    c.eindt AS confirmed_date, c.menge AS confirmed, confirmed_date - due_date AS slip_days
FROM (SELECT *, unnest(confirmations) AS c, generate_subscripts(confirmations, 1) AS entry_no FROM purchase_items)
LEFT JOIN business_partners ON partner_id = lifnr
