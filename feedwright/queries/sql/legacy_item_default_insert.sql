SELECT item_code, company, row_name, default_warehouse, default_price_list FROM legacy_defaults
