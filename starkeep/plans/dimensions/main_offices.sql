SELECT * FROM src_address WHERE lower(rtrim(address_type, ' ')) = 'main office'
