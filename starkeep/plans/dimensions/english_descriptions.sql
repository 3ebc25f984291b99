SELECT * FROM src_description WHERE lower(rtrim(culture, ' ')) = 'en'
