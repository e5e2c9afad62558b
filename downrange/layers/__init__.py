"""The data model as pure transformations: raw pages, staging, bronze, silver and gold."""
