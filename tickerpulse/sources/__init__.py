"""Reading the stored tables, feeds and price files; writing tables back."""
