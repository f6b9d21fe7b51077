SELECT * FROM riders WHERE lower(rtrim(class_id, ' ')) = 'club_a'
