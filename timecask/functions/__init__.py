"""Column-expression building blocks: time conversions, payload codecs, request documents."""
