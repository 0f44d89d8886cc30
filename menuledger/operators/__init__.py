"""DataFrame transformations. Each supports any number of venues, keyed by ``site_id``."""
