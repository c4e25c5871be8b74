"""Tables updated incrementally as inspections, milk records and crop files arrive."""
