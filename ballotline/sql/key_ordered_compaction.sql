-- The rewritten voters table holds exactly the stored rows.
SELECT id, first_name, last_name, full_name, date_of_birth, gender, age, email, phone_number, street, city, state, country, national_id FROM voter_register
