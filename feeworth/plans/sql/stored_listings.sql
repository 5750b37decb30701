SELECT listing_no, schemecode, schemename, isin FROM scheme_catalog
