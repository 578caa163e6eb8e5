"""Column expressions shared by the jobs: name normalisation, strict value parsing,
rider vocabularies, months and distances. All are built-in Spark functions, so they run
inside whole-stage code generation."""
