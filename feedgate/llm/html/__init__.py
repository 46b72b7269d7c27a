"""Extract the main content of web pages using a DOM node classifier."""
