WITH RECURSIVE {{tables}},
{{tagged_catalogue}}
SELECT reel_id, t.cartoon AS old_cartoon, t.cartoon_collection AS old_collection, label AS cartoon,
    collection AS cartoon_collection
FROM tagged_catalogue t
WHERE t.cartoon <> label
    OR list_sort(list_distinct(string_split(t.cartoon_collection, '|')))
        <> list_sort(list_distinct(string_split(collection, '|')))
