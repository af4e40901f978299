-- Purchased items of the analysed code families, with stock in whole units.
SELECT item_id, upper(regexp_extract(item_id, '^([Mm][02]|[EeKk])')) AS prefix, on_hand,
    coalesce(trunc(on_hand), 0)::BIGINT AS stock
FROM current_item_master
WHERE item_attr IN ('P', 'p') AND prefix != ''
