SELECT rider_id AS rider_number, name AS rider_name, class_id AS riding_class FROM riders
