from outskirts.cli import main

main()
