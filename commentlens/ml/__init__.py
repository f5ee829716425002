"""MLlib models. Each is a pipeline of built-in stages, so exported models load without this package."""
