-- Stored voter rows with a null id, first name or last name.
SELECT id, first_name, last_name, full_name,
       list_filter([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN first_name IS NULL THEN 'first_name' END,
                    CASE WHEN last_name IS NULL THEN 'last_name' END], lambda x: x IS NOT NULL) AS missing
FROM voter_register WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL
