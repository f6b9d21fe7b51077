SELECT rider_id, name, length(rtrim(name, ' '))::INT AS name_length FROM riders WHERE name_length <= 4
