from factmill.cli import main

main()
