"""Input readers: declared-schema tables, stored API responses, CSV and workbooks."""
