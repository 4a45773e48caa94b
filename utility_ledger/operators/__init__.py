"""DataFrame-to-DataFrame operators. They read nothing and write nothing themselves."""
